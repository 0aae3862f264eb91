"""Coin prices from many HTTP sources, stored as raw payloads, typed quotes and daily metrics."""

__version__ = "0.2.0"
