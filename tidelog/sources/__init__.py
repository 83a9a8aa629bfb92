"""Reading logs and frames, and writing output logs and tables."""
