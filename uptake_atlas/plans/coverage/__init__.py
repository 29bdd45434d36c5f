"""Geographic and population coverage of projects."""
