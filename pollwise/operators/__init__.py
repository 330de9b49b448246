"""DataFrame operators: table lifecycle, listings, readiness, statements, polls and logs."""
