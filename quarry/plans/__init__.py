"""Jobs bound to a folder of input tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per input table.  Where plain SQL can state what a
job returns, the SQL sits beside the job as a constant named for what it computes, so that
tests can run it in another engine over the same files and compare.
"""
