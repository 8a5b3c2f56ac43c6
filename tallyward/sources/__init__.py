"""Reading the source tables and storing results."""

from tallyward.sources.tables import Source, Sources, open_sources

__all__ = ["Source", "Sources", "open_sources"]
