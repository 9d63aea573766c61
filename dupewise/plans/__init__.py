"""End-to-end jobs over a catalog folder, and the versioned tables they write."""
