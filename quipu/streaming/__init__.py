"""Incremental versions of the loading and totals jobs (Structured Streaming).

Export files land in a folder as they are produced.  Each job reads that folder
as a file stream with a declared schema, applies the same cleaning as the
batch job, and either appends cleaned rows to a table (``loads``) or keeps
grouped totals current (``totals``).  Progress and state live in the job's
checkpoint folder, so a job that is stopped (or loses its driver) and is
started again resumes where it stopped: no file is read twice, no row is lost.
"""
