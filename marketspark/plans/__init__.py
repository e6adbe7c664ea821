"""Composed jobs: several operators planned together as one Spark job."""
