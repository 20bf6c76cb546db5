"""quarry: Spark-native analytics over event, profile, crawl, text, chat and vector tables.

Every job is a DataFrame plan: reads go through schema-checked Parquet scans, the work is
expressed with built-in Spark SQL functions, windows, joins and aggregations, and Python runs
only inside Arrow-batched tasks where no built-in expression can state the logic.
"""

__version__ = "0.1.0"
