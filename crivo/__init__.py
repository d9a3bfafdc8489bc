"""Crivo audits relational schemas and the tables they describe, as Spark DataFrame jobs."""

__version__ = "0.1.0"
