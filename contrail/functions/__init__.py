"""Column-expression helpers: pure JVM expressions, no Python UDFs."""
