"""Inputs and outputs: declared raw schemas, Parquet readers, CSV files and the catalog."""
