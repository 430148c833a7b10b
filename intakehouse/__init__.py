"""A dimensional warehouse for university admissions, built on Spark."""

__version__ = "0.2.0"
