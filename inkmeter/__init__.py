"""Revenue, traffic and engagement analytics for digital publishers, built on PySpark."""

from inkmeter.session import build_session
from inkmeter.settings import Settings
from inkmeter.sources.tables import Tables

__all__ = ["Settings", "Tables", "build_session"]
