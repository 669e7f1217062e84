"""IPv4 text to ordered number and back, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Exactly four dot-separated parts of one to three ASCII digits each, none above 255.
_PART = "(?:[01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
DOTTED_QUAD = rf"^{_PART}(?:\.{_PART}){{3}}\z"


def ip_to_number(ip: Column) -> Column:
    """``a.b.c.d`` -> a*2^24 + b*2^16 + c*2^8 + d; null for anything that is not a valid IPv4.

    One match checks the text; its parts are then cut at the dots.
    """
    head, tail = F.substring_index(ip, ".", 2), F.substring_index(ip, ".", -2)
    parts = [F.substring_index(half, ".", side).try_cast("bigint") for half in (head, tail) for side in (1, -1)]
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ip.rlike(DOTTED_QUAD), value)


def number_to_ip(number: Column) -> Column:
    """Render an IPv4 number as dotted text without leading zeros; null stays null."""
    octets = [F.shiftright(number, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(number.isNotNull(), F.concat_ws(".", *octets))
