"""Scalar column functions shared by the marts.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Text layouts of timestamps found in raw documents and events: whole
# seconds, optionally followed by a fraction of up to six digits.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(text) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss[.ffffff]`` to ``timestamp_ntz``; NULL if unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(TS_TEXT_FORMAT)).cast("timestamp_ntz")


def split_field(text, sep: str, position: int) -> Column:
    """1-based field of ``text`` split on a literal separator; NULL past the end."""
    pattern = "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep
    return F.try_element_at(F.split(_col(text), pattern), F.lit(position))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL if any coordinate is NULL.

    ``2R·asin(sqrt(sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2)))`` with the root's
    argument capped at 1 by ``when`` (``least`` would skip NULL).
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def age_days(start, end) -> Column:
    """The day field of a calendar ``age(end, start)``: days beyond whole months.

    Day-of-month difference, one less if the end's time of day is earlier,
    plus the length of the start's month when negative.
    """
    s, e = _col(start), _col(end)
    d = F.dayofmonth(e) - F.dayofmonth(s)
    earlier = F.date_format(e, "HH:mm:ss.SSSSSS") < F.date_format(s, "HH:mm:ss.SSSSSS")
    d = d - F.when(earlier, 1).otherwise(0)
    return F.when(d < 0, d + F.dayofmonth(F.last_day(s))).otherwise(d)


def epoch_seconds(ts) -> Column:
    """Seconds since the epoch of a timestamp read as UTC wall time."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def local_time(ts_utc, zone) -> Column:
    """UTC wall time to the wall time of the IANA zone in column ``zone``."""
    return F.from_utc_timestamp(_col(ts_utc).cast("timestamp"), _col(zone)).cast("timestamp_ntz")


def hash_key(value) -> Column:
    """Vault hash key: the first 15 hex digits of the MD5 of the decimal text, as bigint."""
    digest = F.md5(_col(value).cast("string"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def md5_uuid(value) -> Column:
    """Lower-case hex MD5 of the text, cut 8-4-4-4-12 with hyphens."""
    h = F.md5(_col(value).cast("string"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def uuid5_key(namespace: str, value) -> Column:
    """Name-based (version 5, SHA-1) UUID of the UTF-8 text under a namespace UUID.

    SHA-1 of namespace bytes followed by name bytes; the first 16 bytes with
    the version nibble set to 5 and the variant bits to ``10``.
    """
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(_col(value).cast("string"), "UTF-8")))
    variant_nibble = F.substring(F.lit("89ab"), (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-5"),
        F.substring(digest, 14, 3), F.lit("-"),
        variant_nibble, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )


def tiered_fee(amount, score_sum, score_count, tiers=None, null_fee=100) -> Column:
    """Percentage of ``amount`` with a floor, chosen by the mean score band.

    The mean is ``score_sum / score_count``; bands are compared exactly as
    ``score_sum < bound * score_count`` so no rounding of the mean can move a
    courier across a band.  ``tiers`` is a list of ``(upper_bound, percent,
    floor)`` in ascending order; the last has no upper bound.  A NULL mean
    gives ``null_fee``.
    """
    tiers = tiers or COURIER_PAY_TIERS
    amt = _col(amount)
    s, n = _col(score_sum), _col(score_count)
    expr = None
    for bound, pct, floor in tiers:
        pay = F.greatest(amt * F.lit(pct).cast("decimal(5,2)") / F.lit(100), F.lit(floor).cast("decimal(19,5)"))
        cond = F.lit(True) if bound is None else (s < F.lit(bound).cast("decimal(5,2)") * n)
        expr = F.when(cond, pay) if expr is None else expr.when(cond, pay)
    return F.when(n.isNull() | (n == 0), F.lit(null_fee).cast("decimal(19,5)")).otherwise(expr)


# Courier pay per order by monthly mean rating r: r < 4 -> max(5%, 100);
# 4 <= r < 4.5 -> max(7%, 150); 4.5 <= r < 4.9 -> max(8%, 175); r >= 4.9 -> max(10%, 200).
COURIER_PAY_TIERS = [(4.0, 5, 100), (4.5, 7, 150), (4.9, 8, 175), (None, 10, 200)]
