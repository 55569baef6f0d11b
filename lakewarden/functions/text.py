"""Text normalisation and extraction used for matching indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number 0-255, leading zeros allowed.
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# A dotted-quad mention that does not touch another digit or a dot-digit pair,
# so it is a maximal run of exactly four numbers.
IPV4_MENTION = (
    r"(?<![0-9])(?<![0-9]\.)" + rf"({_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET})" + r"(?![0-9])(?!\.[0-9])"
)


def norm(c: Column) -> Column:
    """Trim surrounding white space and lower-case, for case-blind matching."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def norm_nonempty(c: Column) -> Column:
    """``norm`` with empty results turned into NULL."""
    v = norm(c)
    return F.when(v != "", v)


def host_key(c: Column) -> Column:
    """Host name as a grouping key: trimmed, lower-cased, NULL when empty."""
    return norm_nonempty(c)


def text_after(c: Column, marker: str) -> Column:
    """The text after the first ``marker`` up to the next space; NULL when absent or empty."""
    v = F.regexp_extract(c, rf"{marker}([^ ]*)", 1)
    return F.when(c.contains(marker) & (v != ""), v)


def ipv4_mentions(c: Column) -> Column:
    """Distinct IPv4 addresses mentioned in a text, as an array (possibly empty)."""
    return F.array_distinct(F.regexp_extract_all(c, F.lit(IPV4_MENTION), F.lit(1)))
