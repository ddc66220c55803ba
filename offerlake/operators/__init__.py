"""DataFrame transformations for the warehouse. None of them modifies a stored table."""
