"""Data quality checks. Each returns the offending rows, so an empty result is a pass.

Arithmetic is exact, bounds are inclusive, and a comparison with null is never a violation.
"""
