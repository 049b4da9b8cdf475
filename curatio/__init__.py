"""Spark jobs that build and maintain a catalog of biomedical datasets, analysis tools
and canned analyses (one saved result of one tool on one dataset).

Subpackages:

* ``sources``   readers and writers: input tables, staged TSV files, stored XML/HTML/JSON
                responses, the catalog (Parquet or JDBC), and the upload-service client.
* ``functions`` column expressions: name keys, text cleaning, metadata validation and unpivot.
* ``operators`` reusable DataFrame operators: contiguous numbering, size-checked lookups.
* ``plans``     the end-to-end jobs (dimension loads, ingest and publishing, schedules,
                loads, reports) and side-by-side submission of independent actions.
* ``streaming`` incremental ingest of upload files as they land.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
