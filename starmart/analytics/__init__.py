"""Approximate aggregations, product graphs and models over the star schema."""
