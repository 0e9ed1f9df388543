"""Named analyses. Each is a function of (spark, folder) that loads the star from a folder
of Parquet tables and returns a lazy DataFrame; several also publish their result.

Where a result can be stated in plain SQL, the module holds that SQL as a constant named
after the analysis (for example `TOTAL_SALES_SQL`), written for DuckDB over the same
tables; the test suite runs both and compares them.
"""
