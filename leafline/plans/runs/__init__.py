"""Jobs that audit training runs."""
