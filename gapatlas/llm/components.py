"""Connected components of a graph held in a table."""

from gapatlas.components import connected_components

__all__ = ["connected_components"]
