"""Timesheet reporting, billing and staffing analytics on Apache Spark."""

from hourbook.parameters import Period
from hourbook.session import build_session
from hourbook.sources.jdbc import Database
from hourbook.sources.tables import Source, Tables, open_tables

__all__ = ["Database", "Period", "Source", "Tables", "build_session", "open_tables"]
