"""Models trained on flows and orders, and their evaluation metrics on held-out data."""
