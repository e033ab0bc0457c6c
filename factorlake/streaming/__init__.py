"""Structured Streaming jobs: incremental refresh and tick / news / response streams."""
