"""Quayside: batch and streaming commerce analytics on PySpark."""
