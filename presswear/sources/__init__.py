"""Readers and writers: typed input tables, file listings, workbooks, stores and run records."""
