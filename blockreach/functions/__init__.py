"""Column expressions composed of built-in Spark functions, which run in the JVM."""
