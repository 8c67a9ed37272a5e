"""Column expression helpers. These functions do not read, shuffle or write data."""
