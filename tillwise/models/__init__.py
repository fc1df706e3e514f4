"""Models trained on transactions. Every fit aggregates all rows in Spark and is reproducible."""
