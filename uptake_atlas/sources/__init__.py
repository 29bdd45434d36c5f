"""Readers for the input tables and their raw source formats: CSV, GeoJSON and OData."""
