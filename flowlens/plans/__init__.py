"""Jobs of the form ``job(spark, data_dir) -> DataFrame`` over a folder of stored tables."""
