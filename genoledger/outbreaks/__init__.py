"""Find nearly identical genomes and the clusters that they form."""
