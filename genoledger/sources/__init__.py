"""Readers for the laboratory's tables, file listings and delivered files."""
