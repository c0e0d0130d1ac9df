"""Incremental Bronze, Silver and Gold processing of card transactions on Apache Spark."""

from tillhouse.warehouse import Settings, Warehouse

__all__ = ["Settings", "Warehouse"]
