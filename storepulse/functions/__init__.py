"""Business rules implemented as column expressions, using only built-in Spark functions."""
