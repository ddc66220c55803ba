"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Input tables are read-only. Queries that write data use a temporary warehouse and
return the result read back from it.
"""
