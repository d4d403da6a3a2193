"""Readers and writers for table directories, tilegroup directories, delimited files and journaled tables."""
