"""Column expressions for names, free text and URLs.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEO_PREFIXES = ("GSE", "GDS")
"""Accession prefixes of the Gene Expression Omnibus (GEO); matched case-sensitively."""

GEO_LANDING_URL = "https://www.ncbi.nlm.nih.gov/geo/query/acc.cgi?acc="
"""Prefix of a GEO dataset's landing page; the accession follows."""

GEO_REPOSITORY_NAME = "gene expression omnibus"
"""Normalised name of the GEO repository in the repository dimension."""

ICON_SITE_ROOT = "https://datamed.org/"
"""Site root that replaces every './' in a repository icon path."""

NBSP = "\u00a0"  # no-break space, found inside saved repository names


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character outside U+0000..U+007F (surrogate pairs count as one)."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def clean_annotation(c: Column | str, double_percent: bool = False) -> Column:
    """Annotation text as stored: ASCII only and double quotes folded to single quotes.

    ``double_percent`` reproduces the old SQL-formatting artefact of writing '%' twice.
    """
    out = F.replace(strip_non_ascii(c), F.lit('"'), F.lit("'"))
    if double_percent:
        out = F.replace(out, F.lit("%"), F.lit("%%"))
    return out


def lower_name(c: Column | str) -> Column:
    """Case-insensitive matching key for tool and term names; never trimmed."""
    return F.lower(_col(c))


def repository_key(c: Column | str) -> Column:
    """Matching key for repository names: lower-cased, no-break spaces read as spaces."""
    return F.translate(F.lower(_col(c)), NBSP, " ")


def is_geo(accession: Column | str) -> Column:
    """True when the accession's first three characters are exactly GSE or GDS."""
    return F.substring(_col(accession), 1, 3).isin(*GEO_PREFIXES)


def rewrite_icon_url(c: Column | str, base: str = ICON_SITE_ROOT) -> Column:
    """Replace every occurrence of './' in an icon path with the site root."""
    return F.replace(_col(c), F.lit("./"), F.lit(base))


def landing_url(accession: Column | str) -> Column:
    return F.concat(F.lit(GEO_LANDING_URL), _col(accession))


def stem_from_path(path: Column | str) -> Column:
    """Table name given by a file path: the file stem with '-' turned into '_'."""
    name = F.regexp_extract(_col(path), r"([^/]+?)(\.[^./]*)?$", 1)
    return F.replace(name, F.lit("-"), F.lit("_"))
