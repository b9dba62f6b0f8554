"""Bike-share availability analytics on Spark, from feed ingestion to rebalancing alerts."""

from spokewise.settings import Settings, Zone

__all__ = ["Settings", "Zone"]
