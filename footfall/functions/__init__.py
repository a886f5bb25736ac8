"""Column expressions for timestamps, IDs, geolocation, and parsing JSON and CSV event data."""
