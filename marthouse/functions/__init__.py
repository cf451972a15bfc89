"""Column-expression helpers: every function returns a native Spark ``Column``."""

from marthouse.functions.scalar import (
    age_days,
    epoch_seconds,
    haversine_km,
    hash_key,
    local_time,
    md5_uuid,
    parse_ts,
    split_field,
    tiered_fee,
    uuid5_key,
    whole_days,
)

__all__ = [
    "age_days", "epoch_seconds", "haversine_km", "hash_key", "local_time", "md5_uuid",
    "parse_ts", "split_field", "tiered_fee", "uuid5_key", "whole_days",
]
