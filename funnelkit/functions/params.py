"""Typed lookups into the repeated ``event_params`` key/value array.

A lookup returns the chosen slot of the *first* entry whose key equals the
requested key exactly, or NULL when no entry has that key or the slot is NULL.
It stays inside the row: ``array_position`` finds the first matching key in
the array of keys and ``get`` reads the same position of the slot array, both
code-generated expressions (a lambda ``filter`` would be interpreted per
element). There is no explode, no join and no extra shuffle. A key repeated
inside one event resolves to its first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value", "float_value", "double_value")


def param_entry(key: str, params: str | Column = "event_params") -> Column:
    """The first entry keyed ``key`` as a struct, or NULL."""
    arr = F.col(params) if isinstance(params, str) else params
    return F.get(arr, (F.array_position(arr["key"], F.lit(key)) - F.lit(1)).cast("int"))


def param_value(key: str, slot: str, params: str | Column = "event_params") -> Column:
    if slot not in SLOTS:
        raise ValueError(f"unknown slot {slot!r}")
    arr = F.col(params) if isinstance(params, str) else params
    position = F.array_position(arr["key"], F.lit(key))
    return F.get(arr["value"][slot], (position - F.lit(1)).cast("int"))


def param_int(key: str, params: str | Column = "event_params") -> Column:
    return param_value(key, "int_value", params)


def param_string(key: str, params: str | Column = "event_params") -> Column:
    return param_value(key, "string_value", params)


def param_double(key: str, params: str | Column = "event_params") -> Column:
    return param_value(key, "double_value", params)


def session_id_param(params: str | Column = "event_params") -> Column:
    """The upstream session id: integer slot of the first ``ga_session_id`` entry."""
    return param_int("ga_session_id", params)
