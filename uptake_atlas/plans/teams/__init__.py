"""Build per-team dashboards from the raw files in each team's data folder.

All folders are processed in a single query plan. The folder is part of every key, so names never match across teams.
"""
