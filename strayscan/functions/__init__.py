"""Column expressions. They take column names or numbers and never trigger a Spark job."""
