"""Jobs that combine portfolio exports into one cleaned report and keep it up to date."""
