"""Readers and writers: landed tables, workbooks, CSV exports."""
