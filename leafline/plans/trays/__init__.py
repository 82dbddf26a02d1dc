"""Jobs that process tray state documents and crop selections."""
