"""Summary reports for sanity-checking master data after a load."""
