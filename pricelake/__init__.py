"""pricelake: monthly commodity price series on Apache Spark.

The library lands scraped pages, CSV files and loose quote items in a
run-partitioned raw layer, cleans them into a processed layer, loads a
validated star schema, and answers trend, ranking, anomaly and exploration
questions over it.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own functions, so Catalyst plans the work and
it scales from a laptop to a cluster.

Subpackages:

* ``functions``  column expressions (text, prices, months, HTML, numbers)
* ``sources``    readers and writers: tables, runs, payloads, pages, items, lake
* ``operators``  cleaning, quantiles, trends, outliers, exploration,
                 warehouse maintenance and data-quality audits
* ``plans``      end-to-end jobs taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming versions of the ingest and load jobs
"""

__version__ = "0.1.0"
