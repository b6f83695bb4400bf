"""Collect, pair, store and analyse railway station boards with PySpark."""
