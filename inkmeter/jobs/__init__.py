"""Batch jobs that publish files or update stored tables. All are safe to rerun after an interruption.

Each takes ``(spark, data_dir, settings, output_dir)`` and returns a DataFrame read back from its output.
Without ``output_dir``, a job does a trial run in a scratch directory that lasts until the process exits.
"""
