"""Job entry points with the signature ``(spark, sf_dir)``, run against the site snapshot in ``sf_dir``.

For jobs that need files on disk, the snapshot is first restored to the shared folder, where they also write output.
Where a result can be expressed in SQL, a ``_SQL`` constant next to the function holds the equivalent DuckDB query;
tests compare the two.
"""
