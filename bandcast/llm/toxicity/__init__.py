"""Toxicity scoring using one Kneser-Ney language model per class."""
