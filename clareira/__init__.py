"""Scrape, publish, store and analyse published statistical tables with PySpark."""

from clareira.layout import AMAZON, Layout
from clareira.session import build_session
from clareira.workspace import Workspace

__all__ = ["AMAZON", "Layout", "Workspace", "build_session"]
