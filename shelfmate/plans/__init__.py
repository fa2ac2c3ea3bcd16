"""End-to-end jobs that connect operators to their inputs, configuration and outputs.

`file_jobs` and `staged_run` process text files. The other modules define the table jobs. Each
table job takes a SparkSession and `data_dir`, the directory of the shop's Parquet tables, and
returns its result. Jobs that write data also take `output`, which defaults to a new shared
directory. The `*_sql` modules provide equivalent DuckDB reference queries for the tests.
"""
