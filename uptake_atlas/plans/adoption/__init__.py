"""Project adoption metrics and organisation similarity."""
