"""Readers: line tables, N-Triples, delimited POI exports and stored run exports."""
