"""Column expressions: text cleaning, number formats and spherical geometry."""

from polestat.functions import geo, text

__all__ = ["geo", "text"]
