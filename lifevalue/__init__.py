"""lifevalue: customer lifetime value analytics on Apache Spark.

The package turns raw order, line-item and membership extracts into clean
orders, customer features, look-alike matches and a probabilistic
repeat-purchase (MBG/NBD) valuation of every customer.  Every public
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the work and it runs on any cluster size.

Sub-packages:

* ``sources``    explicit schemas, readers and writers (Parquet, CSV, tables)
* ``functions``  column expressions and distributed ranking helpers
* ``operators``  cleaning, cohorts, features, encoding, matching, clustering,
                 value model, fitting and data checks
* ``plans``      whole jobs that read the extracts and chain operators
* ``streaming``  incremental versions of the ingestion and summary jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
