"""Approximate metrics from mergeable sketches, for cases where an exact result would shuffle every row."""
