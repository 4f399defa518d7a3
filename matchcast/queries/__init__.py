"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, sf_dir)`` that returns a DataFrame. Queries that run a
job with outputs write them to a new folder under ``spark.checkpoint.dir``; call the job in
``matchcast.plans`` or ``matchcast.streaming`` directly to choose the output folder.

Each query module has a matching ``*_sql`` module with equivalent queries in DuckDB SQL. The tests
compare their results.
"""
