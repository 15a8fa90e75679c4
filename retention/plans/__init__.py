"""End-to-end jobs. Each ``job(spark, root, ...)`` reads the tables below ``root`` and returns a DataFrame."""
