"""Batch jobs, grouped by subject area.

Each module exposes up to three kinds of functions:

* transforms, which take DataFrames and return a DataFrame;
* jobs, which take input locations and an output directory and commit their results there;
* queries, which take ``(spark, data_dir)`` for a directory of tables and return a DataFrame. If a query's
  job writes output, the query runs it in a scratch directory and returns what was written.
"""
