"""Surveillance and study reports, built by pivoting stored cells."""
