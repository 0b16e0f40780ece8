"""End-to-end jobs: mirror, export and profile."""
