"""A near-real-time retail sales warehouse on PySpark."""
