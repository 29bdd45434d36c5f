"""Writers that commit their output atomically and never delete files."""
