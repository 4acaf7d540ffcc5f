"""Reporting queries on the store: dashboard metrics, cross-table analyses and exports."""
