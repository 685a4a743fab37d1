"""Preparation of training corpora: de-duplication, scoring, scanning, mixing, packing and sharding of documents.

Every module holds one operator over DataFrames and one job that applies it to a whole table of a folder.
Intermediate tables are written below ``spark.checkpoint.dir`` (see ``store.py``), so a lost executor costs the
tasks it ran and nothing else.
"""
