"""Column expressions and scalar helpers. None of them triggers a Spark job."""
