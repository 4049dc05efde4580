"""Readers for downloaded feed files and input tables."""
