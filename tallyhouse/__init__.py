"""Retail analytics on PySpark: data cleaning, medallion layers, reporting and machine learning."""

__version__ = "2.0.0"
