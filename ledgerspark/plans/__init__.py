"""The jobs.  Each public job function takes ``(spark, data_dir)``, reads the
input tables it needs from ``data_dir`` and returns a DataFrame."""
