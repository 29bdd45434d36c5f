"""Validation, storage and simplification of boundary geometries."""
