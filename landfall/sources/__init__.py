"""Sources: text lines, CSV, written Avro and Parquet datasets."""
