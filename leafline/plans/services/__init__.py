"""Jobs that run the streaming services over the feeds."""
