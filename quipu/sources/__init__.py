"""Readers and writers.

* ``tables``        - the raw exports, read from Parquet with declared schemas
* ``csv``           - CSV with a header, optionally a file-by-file UTF-8 / Latin-1 decision
* ``json_records``  - files that each hold one JSON array of records
* ``jdbc``          - relational tables over JDBC, with parallel reads and a primary key
* ``text``          - one text line per result row, for reports (fixed layouts or templates)
"""
