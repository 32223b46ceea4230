"""Market reports on technology adoption and entity coverage."""
