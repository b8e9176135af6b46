"""Reading the extracts (Parquet with declared schemas, CSV) and writing releases."""
from veil.sources.tables import SCHEMAS, check_schema, read_parquet, read_table

__all__ = ["SCHEMAS", "check_schema", "read_parquet", "read_table"]
