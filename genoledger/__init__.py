"""Load, store, report on and analyse the results of viral genome sequencing runs with Spark."""

__version__ = "0.1.0"
