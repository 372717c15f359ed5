"""Column expressions that use only Spark built-ins and return null instead of raising on malformed input."""
