"""Jobs and reports.

Each is exposed as DataFrame functions and as a predefined query that takes ``(spark, data_dir)``.
Queries that modify a table run on a copy in a new work directory, leaving their input unchanged.
"""
