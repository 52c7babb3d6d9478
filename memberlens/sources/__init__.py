"""Table schemas and schema-checked reads."""

from memberlens.sources.schemas import SCHEMAS
from memberlens.sources.tables import SchemaMismatch, ShopTables, as_tables, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "ShopTables", "as_tables", "read_table"]
