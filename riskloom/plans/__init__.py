"""The named jobs. Each is a function of ``(spark, data_dir)`` that reads the
source tables from ``data_dir`` and returns a DataFrame; jobs that also
write output put it under the session's shared folder."""
