"""Outage impact metrics for counties, utilities and customers."""
