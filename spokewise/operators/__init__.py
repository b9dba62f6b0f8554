"""DataFrame operators that keep tasks small when data is skewed by key, location or time period."""
