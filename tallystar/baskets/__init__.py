"""Market basket analysis: find products that are ordered together."""
