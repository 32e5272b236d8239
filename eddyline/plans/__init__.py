"""Jobs: each reads the feeds of a data folder and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write a sink also take ``out_dir`` (by
default a fresh run folder under the session's shared checkpoint folder) and return what the
sink holds after the run.
"""
