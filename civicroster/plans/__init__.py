"""Batch jobs, grouped by domain.

A job is a function ``(spark, data_dir, ...)`` that reads a directory of raw feeds and returns a
DataFrame. Its logic lives in a separate DataFrame transformation in the same module, which also
works on stored tables. Jobs that write output take a ``target`` directory; if it is omitted, they
do a dry run in the shared scratch directory.
"""
