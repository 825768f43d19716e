"""Column-to-column helpers. All are built from Spark's own functions, so they stay in the JVM."""
