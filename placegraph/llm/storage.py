"""Intermediate tables in the shared folder of the session."""

from placegraph.sinks.writers import materialise

__all__ = ["materialise"]
