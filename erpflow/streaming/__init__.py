"""File-stream versions of the monthly tables."""
