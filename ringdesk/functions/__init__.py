"""Column expressions for timestamps, coordinates and metrics. None of them triggers a Spark job."""
