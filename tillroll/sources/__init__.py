"""Sources and sinks: raw basket JSON, CSV exports and stored tables."""

from tillroll.sources.io import (
    DEFAULT_TABLE_FORMAT,
    read_baskets_json,
    read_customers_csv,
    read_dimension_csv,
    read_products_csv,
    read_table,
    write_baskets_json,
    write_dimension_csv,
    write_table,
)

__all__ = [
    "DEFAULT_TABLE_FORMAT",
    "read_baskets_json",
    "read_customers_csv",
    "read_dimension_csv",
    "read_products_csv",
    "read_table",
    "write_baskets_json",
    "write_dimension_csv",
    "write_table",
]
