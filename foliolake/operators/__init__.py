"""Reusable DataFrame transformations shared by jobs, reports, models and streams."""
