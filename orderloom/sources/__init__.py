"""Data sources: input tables, document directories, catalog files and recognizers."""
