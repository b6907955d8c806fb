"""Streaming between JSON messages and tables: consumers, validation, live results and publishing."""
