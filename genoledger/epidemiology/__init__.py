"""Lineage and clade analysis by time, location and vaccination status."""
