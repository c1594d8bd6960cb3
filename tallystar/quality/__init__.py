"""Data quality jobs that detect issues in the sources and measure their impact on metrics."""
