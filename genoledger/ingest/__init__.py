"""Transform tool output and sample sheets into numbered records and cells."""
