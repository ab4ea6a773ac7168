"""shardfold: consolidate sharded and archived tables into month-partitioned ODS tables on Spark.

The package is organised by role:

* ``functions``  - column expressions (time slices, month partitions, Java-compatible tokens).
* ``operators``  - DataFrame -> DataFrame transforms (align, union, dedup, counts, text, sketches).
* ``sources``    - readers and writers (Parquet folders, JDBC, catalog tables, the versioned lake).
* ``plans``      - end-to-end jobs (pull, cleanse, audit, nightly run) and named reports.
* ``streaming``  - Structured Streaming versions of staging, dedup and counting.
"""

__version__ = "0.1.0"
