"""End-to-end jobs that load data into the store and optionally generate reports."""
