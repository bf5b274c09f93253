"""A bronze, silver and gold lakehouse for sensor telemetry, built on PySpark."""

__version__ = "0.1.0"
