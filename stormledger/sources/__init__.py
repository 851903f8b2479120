"""Data sources and sinks: inputs, feed JSON, output tables and scratch storage."""
