"""Geospatial analysis of outages: postal zones, hotspots, weak spots and storms."""
