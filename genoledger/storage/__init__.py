"""Storage for results: the cell store, keyed tables, CSV reports and scratch space."""
