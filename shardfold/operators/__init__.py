"""DataFrame -> DataFrame transforms built from Spark's own expressions."""
