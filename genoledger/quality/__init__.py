"""Data quality checks on sheets, samples and runs that diagnose missing data before it affects a report."""
