"""Job market analyses that read Silver because they cannot be derived from the fact tables."""
