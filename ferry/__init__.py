"""ferry: move relational tables through delimited-file layers into a target table, cleaning them on Spark.

The package is organised as:

* ``ferry.functions``  column expressions (space trimming, strict ISO timestamps, type validity)
* ``ferry.operators``  ``DataFrame -> DataFrame`` building blocks (mapping, dedup, quality, audit, history)
* ``ferry.sources``    readers and writers (delimited files, JDBC, catalog tables, columnar layers)
* ``ferry.plans``      the migration jobs (extract, standardize, load, whole migration, incremental runs)
* ``ferry.streaming``  the same jobs fed by files as they arrive

Every job function takes ``(spark, tables_dir)`` and reads the user tables as parquet from
``tables_dir``; the operators underneath take DataFrames and never collect rows to the driver.
"""

__version__ = "0.1.0"
