"""Writers: the audit layers to Parquet and the marts to a relational database."""
