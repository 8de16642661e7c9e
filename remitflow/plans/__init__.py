"""Predefined pipelines over a data directory, each a function of ``(spark, data_dir)``.

A plan composes sources, jobs and analytics and returns a DataFrame. It never writes to
the data directory: tables, topics and checkpoints go to a new scratch directory. Final outputs
go there too, unless the ``out`` argument specifies a new directory for them.

If a plan's result can be expressed in SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB
query over views named after the tables. Tests compare each plan with this independent reference query.
"""
