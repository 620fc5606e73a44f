"""Reports and denormalized extracts for warehouse consumers."""
