"""Jobs: each builds one result from the stored tables in a folder.

Every job takes ``(spark, tables_dir)``: the folder holds the stores as
``<name>.parquet``.  Jobs return DataFrames and never collect their rows.
"""
