"""Loading the star schema and raw catalogue deliveries."""

from starlens.sources.star import Star, load_star, read_table
from starlens.sources.schemas import CUSTOMERS, PRODUCTS, SALES, PRODUCT_CSV_LINES

__all__ = ["Star", "load_star", "read_table", "SALES", "CUSTOMERS", "PRODUCTS", "PRODUCT_CSV_LINES"]
