"""Read-only reports on postings, state tables and service responses."""
