"""Models trained on aggregated sales features, fitted with either aggregations or MLlib."""
