"""The jobs of each domain, one function per query.

Every job takes ``(spark, tables_dir)`` - the folder holding the raw tables as
Parquet - plus optional parameters, and returns its result as a DataFrame.
Jobs that publish a report also write it under ``output_dir`` (or a fresh run
folder under the shared output root, see ``quipu.session``).

* ``accidents``   - police road-accident reports
* ``electricity`` - billed electricity use, as a star schema
* ``schools``     - the school staffing census
* ``seismic``     - the volcano seismic catalogue
"""
