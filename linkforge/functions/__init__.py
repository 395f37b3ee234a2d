"""Column expressions: the per-row rules, all built from Spark built-ins."""
