"""Job plans: DataFrame-level builders plus ``(spark, base_dir)`` job entry points."""
