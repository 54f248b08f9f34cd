"""Statistical models of lineages, mixtures and sequencing failure."""
