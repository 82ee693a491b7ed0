"""Reading landing files and writing curated Parquet."""
