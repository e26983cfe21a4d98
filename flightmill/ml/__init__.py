"""Delay models: feature encoding, training, evaluation and scoring."""
