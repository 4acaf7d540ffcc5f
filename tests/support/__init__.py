"""Shared test helpers for building tables and comparing results."""
