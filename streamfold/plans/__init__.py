"""Jobs over topic tables, each ``(spark, data_dir, ...) -> DataFrame``."""
