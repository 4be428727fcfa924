"""Batch query plans over a folder of roomflow tables.

Every function here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame built from the tables in that folder; nothing is collected.
"""
