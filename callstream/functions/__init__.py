"""User-supplied functions applied the Spark way, plus the report formatter."""
