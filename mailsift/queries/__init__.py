"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output also accept an `output_dir`, which defaults to a new directory under
spark.checkpoint.dir. Queries expressible in SQL have an equivalent `*_SQL` constant in the DuckDB
dialect, which runs against views named after the tables. The tests compare the two results.
"""
