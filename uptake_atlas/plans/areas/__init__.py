"""Census statistics and spatial relationships for LSOAs (small areas) and local authorities."""
