"""Jobs that process the crop samples."""
