"""Analyses that combine air-quality and weather data."""
