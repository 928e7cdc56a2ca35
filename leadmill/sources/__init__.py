"""Readers for landed files and storage for the state tables."""
