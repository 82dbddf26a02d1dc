"""Jobs that process the leaf image directory tree."""
