"""Named jobs over the landed tables. Each job is a function of
``(spark, data_dir, **parameters)`` that returns a DataFrame."""
