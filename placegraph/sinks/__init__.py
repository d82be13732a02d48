"""Writers: N-Triples text, versioned Parquet tables, CSV, JSON and text records."""
