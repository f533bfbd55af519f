"""Readers and writers: landing tables, workbooks, count files and result tables."""
