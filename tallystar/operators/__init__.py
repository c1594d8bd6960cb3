"""Reusable DataFrame transformations that take no paths and publish no outputs."""
