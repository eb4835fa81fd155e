"""Hourly weather, soil, air-quality and pollen forecasts for garden sites, on Spark."""

__version__ = "0.1.0"
