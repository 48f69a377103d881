"""Approximate aggregations using mergeable sketches, for metrics that are too expensive to maintain exactly."""
