"""Retail back-office reports, maintenance jobs and live tables built on Apache Spark."""

from tillwork.scope import Period, Scope
from tillwork.sources.tables import Tables, open_tables

__all__ = ["Period", "Scope", "Tables", "open_tables"]
