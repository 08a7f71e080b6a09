"""Ready-made jobs.  Each job is a function ``(spark, data_dir, ...)`` returning a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs
that write output take an ``output`` path; without one they write to a fresh
folder under the session's shared checkpoint folder.  Such jobs return what
they read back from their output, which proves the written files.
"""
