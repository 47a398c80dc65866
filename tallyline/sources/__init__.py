"""Readers for the landed tables and writers for published results."""

from tallyline.sources.sinks import publish, publish_view
from tallyline.sources.tables import SCHEMAS, Tables, read_table, schema_of

__all__ = ["SCHEMAS", "Tables", "read_table", "schema_of", "publish", "publish_view"]
