"""Identity resolution jobs that find records describing the same person or entity."""
