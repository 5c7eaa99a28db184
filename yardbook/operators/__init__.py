"""Reusable DataFrame transformations that preserve parallelism under key skew."""
