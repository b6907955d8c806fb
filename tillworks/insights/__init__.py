"""Dashboards built on the KPIs: trends, scorecards, funnels, cohorts and segments."""
