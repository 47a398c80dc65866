"""Training-data preparation: cleaning, de-duplicating, mixing and encoding text corpora."""
