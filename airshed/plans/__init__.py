"""Named queries over a directory of source tables, each a function of ``(spark, data_dir)``.

A query connects operators or jobs to their input tables. Any additional parameters have defaults
suited to the sample data. Jobs run in a new scratch directory, and their output is read back from
it and returned.
"""
