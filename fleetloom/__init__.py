"""Spark pipelines for cleaning and analysing transit telemetry from raw GPS and stop feeds."""
