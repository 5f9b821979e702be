"""Jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

`root` holds the raw message table and the current tables as `<root>/<name>.parquet`.
The jobs compose the operators and let Catalyst plan them; nothing is collected.
"""
