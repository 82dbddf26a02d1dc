"""Jobs that process raw camera frames."""
