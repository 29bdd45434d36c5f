"""Intermediate steps of the dashboard build, each exposed as its own table.

Use these to debug an unexpected number on a dashboard: each shows the output of a single
transformation or join. They call the same functions as the build.
"""
