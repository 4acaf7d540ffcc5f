"""Seamark: clean, validate, load, edit and audit sea-rescue records with Spark."""

__version__ = "0.1.0"
