"""Jobs that process historical sensor data."""
