"""Reading and writing the catalogue tables."""
