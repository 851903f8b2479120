"""Example-based tests for each query, with small inline inputs and hand-calculated expected results."""
