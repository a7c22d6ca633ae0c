"""Read-only reports on input folders, staged rows and the store."""
