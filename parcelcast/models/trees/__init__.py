"""Histogram-based tree learners. Splits are chosen from statistics that Spark aggregates by node, feature and bin."""
