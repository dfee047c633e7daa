"""Spark-native analytics for per-season basketball player statistics.

The package loads season feeds into partitioned fact tables, cleans player
names, scores player-seasons against configurable fantasy weights, builds
career features and next-season targets, and fits forecasting models with
Spark MLlib.  Everything is expressed as DataFrame plans so that Catalyst
and adaptive query execution choose the physical strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
