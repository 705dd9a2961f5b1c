"""Reading the marketplace tables, catalog files, the operational database and change topics."""
