"""Analysis metadata: one JSON object per upload row, unpivoted to (term, value) pairs.

Everything here is a column expression evaluated in the JVM, row by row, so the work
spreads with the uploads and never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curatio.functions.text import strip_non_ascii

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}
"""Parser options that accept standard JSON only."""

ENTRY_SCHEMA = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(c: Column | str) -> Column:
    """The object's members as a map in text order.

    Repeated keys are all kept.  A string value gives its decoded text, JSON null gives
    null, anything else its compact JSON text.  Not an object: null.
    """
    return F.from_json(_col(c), ENTRY_SCHEMA, STRICT_JSON)


NUMBER_MARK = "\ue000"
"""Private-use character that marks a number kept as text."""

_NEXT_NUMBER = (r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)'  # signs, words and whole strings
                r"(-?\d[\d.eE+-]*+)")


def quote_numbers(c: Column | str) -> Column:
    """The JSON text with every number outside strings as a marked string.

    The parser would rewrite numbers (1.50 as 1.5, 1e5 as 100000.0); strings it keeps.
    """
    return F.regexp_replace(_col(c), _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


def unquote_numbers(value: Column) -> Column:
    """A parsed value with the numbers that :func:`quote_numbers` marked as they were written."""
    return F.translate(F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*)"', "$1"), NUMBER_MARK, "")


def is_json_object(c: Column | str) -> Column:
    """True when the whole text is exactly one strict JSON object.

    The parser stops at the end of the first value, so the text is parsed inside two
    wrappers: as the only element of an array of objects (fails for a non-object and for
    most trailing text) and as a member of an object (fails for trailing text that
    closes the array).  Trailing text that survives one wrapper always breaks the other.
    """
    text = _col(c)
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    as_member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v:map<string,string>>",
                            STRICT_JSON)
    ok = (F.size(as_array) == 1) & as_member["v"].isNotNull()
    return F.coalesce(ok, F.lit(False))


def term_name(key: Column, lower_keys: bool = True) -> Column:
    """Term name of a metadata key: non-ASCII removed, then lower-cased unless asked not to."""
    name = strip_non_ascii(key)
    return F.lower(name) if lower_keys else name


def metadata_pairs(c: Column | str, lower_keys: bool = True) -> Column:
    """``array<struct<name, value>>`` with one entry per distinct term name.

    When a name occurs more than once in an object (also after case folding), the
    occurrence latest in the text wins.  Entries are sorted by name, latest first within
    a name, and one fold keeps the first entry of each run: O(k log k) for k keys, inside
    the row, no shuffle.  The fold reads only its accumulator, so the parse and sort run
    once per row however many keys the object has.
    """
    entries = F.map_entries(parse_object(quote_numbers(c)))
    keyed = F.transform(
        entries,
        lambda e, i: F.struct(
            term_name(e["key"], lower_keys).alias("name"),
            (-i).alias("rev_pos"),
            strip_non_ascii(unquote_numbers(e["value"])).alias("value"),
        ),
    )
    pair = "array<struct<name:string,value:string>>"
    return F.aggregate(
        F.array_sort(keyed),
        F.array().cast(pair),
        lambda acc, e: F.when(
            F.coalesce(F.try_element_at(acc, F.lit(-1))["name"] != e["name"], F.lit(True)),
            F.concat(acc, F.array(F.struct(e["name"].alias("name"), e["value"].alias("value")))),
        ).otherwise(acc),
    )
