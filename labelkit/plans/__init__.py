"""Whole jobs. Each job function takes ``(spark, root)`` - the session and the folder of a data set's
Parquet tables - and returns its result DataFrame; jobs that persist tables write them under the
session's checkpoint folder (see ``labelkit.session``)."""
