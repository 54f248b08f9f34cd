"""Default parameters for the built-in queries, which are given only a data directory."""

import datetime as dt

# Use a fixed timestamp instead of the current time so query results are reproducible.
AS_OF = dt.datetime(2022, 6, 1, 9, 5, 3)

REPORTED_RUN = "CGS_000302"

# The run that one user loads while another concurrently loads the remaining runs.
SEPARATE_RUN = "CGS_000417"

FIRST_LOAD_ID = 1
