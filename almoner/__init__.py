"""Almoner: prepare and analyse charitable grant records on Apache Spark."""

__version__ = "0.1.0"
