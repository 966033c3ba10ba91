"""Call-centre operations analytics on Spark: calls, agent sessions, workload and performance."""

__version__ = "0.2.0"
