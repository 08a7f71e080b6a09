"""Weather jobs over fixed-width observation records, station lists and climate files."""
