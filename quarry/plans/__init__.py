"""Ready-made queries ``f(spark, data_dir)`` over a folder of ``<table>.parquet`` inputs.

Each module ``<name>.py`` has a companion ``<name>_sql.py`` whose constants
state, in DuckDB SQL over the same tables, what the query of the same name
returns; the test suite compares the two.
"""
