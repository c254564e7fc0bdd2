"""Warehouse storage layers and the batch jobs that load and maintain them."""

from lanewise.warehouse.store import Warehouse

__all__ = ["Warehouse"]
