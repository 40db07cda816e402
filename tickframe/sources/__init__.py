"""Raw-table readers, feed cleaning, payload parsing and versioned tables."""
