"""Normalisation of labels and page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def channel_key(c) -> Column:
    """Marketing channel label: trimmed, lower-cased, 'unknown' when missing."""
    k = F.lower(strip_ws(c))
    return F.when(k.isNull() | (k == ""), F.lit("unknown")).otherwise(k)


def device_key(c) -> Column:
    """Device label: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def page_key(c) -> Column:
    """Page path key: trimmed, lower-cased, query cut, trailing '/' removed.

    NULL for missing or empty pages.  '/' stays '/'.
    """
    k = F.lower(strip_ws(c))
    k = F.split_part(k, F.lit("?"), F.lit(1))
    k = F.when((k != "/") & k.endswith("/"), F.regexp_replace(k, "/$", "")).otherwise(k)
    return F.when(k != "", k)


def page_type(key) -> Column:
    """Coarse page type of a page key."""
    key = _col(key)
    return (F.when(key.isin("/home", "/"), "home")
            .when(key == "/search", "search")
            .when(key.startswith("/product/"), "product")
            .when(key == "/cart", "cart")
            .when(key == "/checkout", "checkout")
            .otherwise("other"))


def product_id(key) -> Column:
    """Product number of a '/product/<digits>' page key, else NULL."""
    key = _col(key)
    digits = F.regexp_extract(key, r"^/product/(\d+)$", 1)
    return F.when(key.rlike(r"^/product/\d+$"), digits.try_cast("bigint"))


def whole_number(c) -> Column:
    """Trimmed text as a 32-bit integer when it is a whole number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))
