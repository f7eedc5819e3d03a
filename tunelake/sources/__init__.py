"""Readers and writers: landed tables, response pages, raw JSON and CSV copies,
and versioned table snapshots."""
