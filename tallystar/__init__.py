"""Sales warehouse jobs on Spark: from raw extracts and change feeds to BI-ready tables."""

__version__ = "0.1.0"
