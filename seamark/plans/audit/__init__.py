"""Audit log jobs: table reconstruction, activity reports and integrity checks."""
