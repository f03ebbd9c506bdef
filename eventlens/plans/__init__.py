"""Jobs over the shop's tables: each takes (spark, base folder) and returns a DataFrame.

Where a job's result can be stated in SQL, the SQL sits beside it as a
module-level constant; the tests run it in DuckDB and compare.
"""
