"""Fetch, clean, load and analyse food-safety inspection records with Spark."""

__version__ = "0.1.0"
