"""Named queries that expose each library result as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables defined in ``sources.datasets`` and is treated as read-only.
Queries for jobs that modify a store act as dry runs: they run the job on a private copy in a
scratch directory and return what was written.
"""
