"""Toxicity detection: tag toxic words with a linear-chain CRF and score documents from its marginals."""
