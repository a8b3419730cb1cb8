"""ordermill: ingest, conform and publish order and inventory feeds with PySpark.

The library turns landed e-commerce ERP feeds (paged order and stock API
responses, CSV and workbook exports, master data) into typed, analysis-ready
tables, derives exact-decimal margin metrics and publishes results atomically.

Sub-packages:

* ``functions`` - column expressions (null tokens, strict parsing, keys).
* ``operators`` - DataFrame -> DataFrame transforms composed with ``df.transform``.
* ``sources``   - readers for landed tables, API pages, CSV and xlsx files.
* ``sinks``     - versioned atomic publishing, CSV export, JDBC staging.
* ``plans``     - end-to-end jobs and reports built from the operators.
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
