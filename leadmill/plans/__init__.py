"""Batch jobs that compose operators into a single atomic update of the stored state."""
