"""Warehouse table definitions, bronze, silver and gold loads, and maintenance jobs."""

from farehouse.warehouse.catalog import Warehouse
from farehouse.warehouse.run import run_batch, run_files

__all__ = ["Warehouse", "run_batch", "run_files"]
