"""Ready-made runs of the jobs and reports over one folder of delivered tables.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. Tables that it stores go to a
fresh working folder under ``spark.checkpoint.dir``. Where SQL can state a query's result, the constant
``<QUERY>_SQL`` beside it does so in DuckDB's dialect, over views named after the tables.
"""
