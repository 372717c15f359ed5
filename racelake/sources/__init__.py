"""Reading and writing: declared schemas, CSV files, Parquet tables and the shared work folder."""
