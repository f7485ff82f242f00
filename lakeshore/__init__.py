"""lakeshore: analytics-ready tables from raw event, sales and reference data, on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``    – declared schemas, readers for JSON, CSV, text and Parquet, and sinks.
* ``functions``  – column expressions (time, dates, text, geography, safe casts).
* ``operators``  – reusable relational building blocks (upsert, dense keys, top-k,
                   cubes, phase windows, data-quality checks).
* ``plans``      – the warehouse and lake jobs built from them (listening, rentals,
                   OLAP, SSB, bike trips, web logs, text, travel, quality reports).
* ``streaming``  – incremental refresh of the listening fact from newly arriving files.

Every job takes its input location as an argument and leaves planning to Catalyst.
``python -m lakeshore list`` names the jobs; ``python -m lakeshore <job> <data_dir>`` runs one.
"""

__version__ = "0.1.0"
