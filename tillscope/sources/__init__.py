"""Readers for Parquet tables, CSV and text files, and relational databases."""
