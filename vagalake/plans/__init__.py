"""Transformations that build the lake's datasets, and the jobs that load them."""
