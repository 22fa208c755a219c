"""Writers that publish Parquet tables in the catalog."""
