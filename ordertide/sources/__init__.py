"""Where order data comes from and goes to: Parquet tables, the message stream, JDBC."""
