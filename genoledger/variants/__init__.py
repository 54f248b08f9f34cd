"""Analyses of variant calls and amino acid mutations."""
