"""Keyed DataFrame operators on vertex, segment, split and point tables."""
