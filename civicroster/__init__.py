"""Clean, validate, load and search feeds of public entities, their staff and CRM accounts."""

__version__ = "0.1.0"
