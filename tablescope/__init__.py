"""tablescope: understanding tables at scale with Spark.

Plain functions take DataFrames (or a folder of Parquet tables) and return
DataFrames, so Spark plans and runs every analysis over the full data:

* ``sources``    reading tables, parsing uploaded dashboard exports, saving datasets
* ``functions``  shared column expressions: null rules, parsing, exact quantiles,
                 row positions, statistical tests
* ``operators``  the analyses: effectiveness, profiling, sampling, charts, ranking,
                 cross-dataset matching, trends, catalog maintenance, text tagging
* ``plans``      ready-made jobs that read the service's tables from a folder
* ``streaming``  incremental ingestion of the interaction feed
"""

__version__ = "0.1.0"
