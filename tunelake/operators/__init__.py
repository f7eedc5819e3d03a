"""DataFrame -> DataFrame operators over landed and derived tables."""
