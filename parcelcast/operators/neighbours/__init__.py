"""Nearest-neighbour search between two large tables."""

from parcelcast.operators.neighbours.join import nearest_neighbours, nearest_others

__all__ = ["nearest_neighbours", "nearest_others"]
