"""Reusable distributed DataFrame transformations shared across jobs."""
