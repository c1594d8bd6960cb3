"""Sketches and sampling for approximate results with known error bounds and bounded state."""
