"""blotter: batch and streaming analytics over city crime-report tables on Apache Spark.

The library loads the two crime-report files (an older and a newer period), the
reverse-geocoding points, the ZIP income table and the police stations, cleans
their dirty text columns with native Spark expressions, and answers questions
such as the busiest months of each year, street incidents per part of the day,
victims by descent in rich and poor areas, and the distance from each report
to its area's police station.

Layout:

* ``blotter.sources``   - declared table schemas, readers and writers, CSV line parsing
* ``blotter.functions`` - column expressions (dates, day parts, descent labels, money, distance)
* ``blotter.operators`` - reusable DataFrame operators (top-n, funnels, audits, joins, sketches)
* ``blotter.plans``     - end-to-end queries, each ``query(spark, data) -> DataFrame``
* ``blotter.streaming`` - Structured Streaming versions of the ingest and summary jobs

Every query takes ``data``: a folder holding ``<table>.parquet`` files, or a
mapping from table name to path.
"""

__version__ = "0.1.0"
