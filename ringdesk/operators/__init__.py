"""General-purpose operators that stay parallel under key skew."""
