"""Named queries: each runs one operator or job on a dataset folder, as ``query(spark, folder)``.

The dataset is read-only. Jobs that produce output write to a new folder under
``spark.checkpoint.dir``, then read it back and return it. Streaming jobs replay their input table
in several batches, restarting from the checkpoint between batches. Additional parameters are
keyword arguments with defaults.
"""
