"""Models that are trained and applied on Spark, and evaluated on held-out data."""
