"""Jobs: each reads landed tables from a folder and returns the result DataFrame."""
