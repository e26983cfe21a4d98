"""Named end-to-end queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. A plan wires them to the operators
and jobs, and writes any intermediate output to a scratch folder of the running application.
Each group's ``*_sql`` module defines equivalent DuckDB queries to cross-check the results.
"""
