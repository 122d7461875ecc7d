"""Printable report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def temperature_line(station: Column, fahrenheit: Column) -> Column:
    """'<station> minimum temperature: <f with two decimals> F'."""
    return F.format_string("%s minimum temperature: %.2f F", station, fahrenheit)
