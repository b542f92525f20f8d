"""Lightweight models trained on stored results, as low-cost fallbacks for the large models."""
