"""Training data preparation, and model training and evaluation jobs."""
