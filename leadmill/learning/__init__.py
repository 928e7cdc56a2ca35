"""Models trained on historical data to prioritize paid requests and improve name-matching recall."""
