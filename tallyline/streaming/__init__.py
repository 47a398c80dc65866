"""Incremental and streaming maintenance of derived tables."""
