"""Readers and writers: Parquet tables, delimited text, landed manifest lines, file-system calls."""
