"""Column-expression helpers; all run inside Spark's generated code, no Python UDFs."""
