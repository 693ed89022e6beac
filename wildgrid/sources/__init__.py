"""Input tables, persisted tables, and data import and export."""
