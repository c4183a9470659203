"""Column-expression helpers: every function returns a Spark Column."""
