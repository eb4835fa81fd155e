"""Writers for files, catalog tables, databases, the star schema, and tables with atomic commits."""
