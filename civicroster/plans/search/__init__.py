"""Searches for entities and contacts."""
