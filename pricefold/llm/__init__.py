"""Training-data preparation: filtering, de-duplication, mixing, packing and search over text corpora."""
