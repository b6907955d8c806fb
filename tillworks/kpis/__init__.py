"""The thirteen KPIs used in the daily, weekly and monthly reports."""
