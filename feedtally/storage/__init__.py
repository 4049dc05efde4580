"""Storage layer for published tables and shared scratch space."""
