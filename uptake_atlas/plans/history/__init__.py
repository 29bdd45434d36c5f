"""Change tracking, trends and forecasts based on the monthly export history."""
