"""Expressions over the nested arrays of web events, without exploding rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item names that only stand for "no name" (compared after lower-casing).
PLACEHOLDER_ITEM_NAME = "not set"


def first_param(params: Column, key: str) -> Column:
    """The value of the first parameter whose key is exactly ``key``, with its slots.

    Keys may repeat or be absent: the first match wins and an absent key gives
    NULL (``get`` returns NULL past the end instead of failing).
    """
    return F.get(F.filter(params, lambda p: p["key"] == F.lit(key)), 0)["value"]


def param_int(params: Column, key: str) -> Column:
    """``int_value`` of the first parameter whose key is exactly ``key``."""
    return first_param(params, key)["int_value"]


def item_has_real_name(items: Column) -> Column:
    """True when some item has a name that is not NULL, empty or 'not set'.

    Only the exact lower-cased text 'not set' is a placeholder, so
    '(not set)' and ' NOT SET' count as names.
    """
    return F.exists(
        items,
        lambda x: x["item_name"].isNotNull()
        & (x["item_name"] != F.lit(""))
        & (F.lower(x["item_name"]) != F.lit(PLACEHOLDER_ITEM_NAME)),
    )
