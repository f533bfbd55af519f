"""End-to-end jobs over the landing tables.

Every job takes ``(spark, tables_dir, ...)``, reads the tables it needs from that
folder and returns a DataFrame.
"""
