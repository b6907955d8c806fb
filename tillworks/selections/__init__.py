"""Queries that select the rows eligible for the next step in the shop workflow: a session, checkout or ticket."""
