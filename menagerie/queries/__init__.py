"""Jobs and queries, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a read-only snapshot directory containing the tables of
``menagerie.sources.inputs``. A query that needs to write uses its own scratch warehouse, so it
acts as a dry run of the job without modifying a live warehouse.
"""
