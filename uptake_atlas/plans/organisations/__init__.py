"""Maintenance jobs for the manually maintained organisation list."""
