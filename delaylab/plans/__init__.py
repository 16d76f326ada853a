"""Named end-to-end jobs. Each takes ``(spark, data_dir)``: the folder holding the input tables."""
