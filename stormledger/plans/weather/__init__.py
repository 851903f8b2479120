"""Transformations of the weather provider's archive and outlooks, and weather lookups for outages."""
