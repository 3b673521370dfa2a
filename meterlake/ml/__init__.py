"""Train, score and evaluate tip prediction models."""
