"""Named queries over a directory of the shop's tables.

Each query is a function of ``(spark, data_dir)`` that passes stored tables to an analysis, job or
model. Streaming jobs process the table in backlog mode and their output is read back. Where a result
can be expressed in SQL, the ``<QUERY>_SQL`` constant next to the query holds a DuckDB reference
implementation, and the tests compare the two.
"""
