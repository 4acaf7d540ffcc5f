"""Definitions of the sea-rescue tables: columns, flat and warehouse validation rules, and dimensions."""
