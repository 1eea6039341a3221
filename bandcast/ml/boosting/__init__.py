"""Gradient-boosted trees with pinball or squared loss. See ``trainer`` for the algorithm."""

__all__ = []
