"""Machine learning jobs trained on the feeds. Held-out rows are always excluded from training."""
