"""Readers and writers for the raw inputs and stored marts."""

from invoicemart.sources.files import (
    MissingColumnError,
    read_country_regions,
    read_customer_history,
    read_declared,
    read_invoice_arrivals,
    read_invoice_lines,
    read_product_history,
    table_path,
    write_table,
)

__all__ = [
    "MissingColumnError",
    "read_country_regions",
    "read_customer_history",
    "read_declared",
    "read_invoice_arrivals",
    "read_invoice_lines",
    "read_product_history",
    "table_path",
    "write_table",
]
