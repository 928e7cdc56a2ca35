"""DataFrame-to-DataFrame transformations. None of them modifies a stored table."""
