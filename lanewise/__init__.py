"""Analytics for operational event streams on Spark: raw messages, parsed events, facts and views."""

from lanewise.lanes import Lane
from lanewise.session import build_session
from lanewise.warehouse import Warehouse

__all__ = ["Lane", "Warehouse", "build_session"]
