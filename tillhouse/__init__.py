"""A retail sales data warehouse and analytics library built on Apache Spark.

Most functions take DataFrames and return a DataFrame. The corresponding ``run_*`` entry points take
``(spark, data_dir)`` and apply those functions to a directory of source tables.
"""

__version__ = "0.1.0"
