"""Readers bound to the fixed schemas, and the table sinks reports land in."""

from shoplens.sources.tables import ShopTables, bind

__all__ = ["ShopTables", "bind"]
