"""End-to-end jobs: each reads the fleet tables from a folder and returns a result DataFrame."""
