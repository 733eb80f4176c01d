"""Metric views: measures that are defined once and grouped by any of their dimensions at query time."""
