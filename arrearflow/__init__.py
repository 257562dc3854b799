"""Load, validate and report on fixed-width employer debt records with Spark."""

__version__ = "0.1.0"
