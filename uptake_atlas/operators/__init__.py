"""Reusable DataFrame-to-DataFrame operators with no dashboard-specific logic."""
