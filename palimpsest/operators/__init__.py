"""DataFrame -> DataFrame operators over source, edit and action tables."""
