"""tillbook: sales, stock and back-office jobs for a multi-shop retail chain, on Apache Spark.

Every operator takes DataFrames (usually through a :class:`tillbook.sources.tables.Tables`
bundle) and returns DataFrames; nothing is collected to the driver. Batch jobs with a
``(spark, location)`` signature live in :mod:`tillbook.jobs`.
"""

__version__ = "0.1.0"
