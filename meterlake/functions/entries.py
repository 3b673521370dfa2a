"""Helpers for arrays of ``(name, value)`` structs, such as tags and metrics, that may contain duplicate names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_value(entries: Column | str, name: str) -> Column:
    """Return the value of the last entry named ``name``, or null if there is none."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["name"] == name), F.lit(-1)
    )["value"]


def has_name(entries: Column | str, name: str) -> Column:
    """Check whether any entry is named ``name``, regardless of its value."""
    return F.exists(entries, lambda entry: entry["name"] == name)


def has_entry(entries: Column | str, name: str, value: str) -> Column:
    """Check whether any entry matches both ``name`` and ``value``."""
    return F.exists(
        entries, lambda entry: (entry["name"] == name) & (entry["value"] == value)
    )


def with_entry(entries: Column | str, name: str, value: str) -> Column:
    """Upsert an entry by removing all entries named ``name`` and appending the new one.

    Other entries keep their order. A null array is treated as empty.
    """
    other_entries = F.filter(entries, lambda entry: ~entry["name"].eqNullSafe(name))
    new_entry = F.array(
        F.struct(F.lit(name).alias("name"), F.lit(value).alias("value"))
    )
    return F.coalesce(F.concat(other_entries, new_entry), new_entry)
