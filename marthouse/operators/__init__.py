"""Relational operators composed from DataFrame primitives."""

from marthouse.operators.ranking import approx_quantile_score, global_row_number, quantile_score
from marthouse.operators.spatial import nearest_place, within_km_pairs
from marthouse.operators.vault import (
    hashdiff,
    hub_collisions,
    hub_rows,
    link_key,
    link_rows,
    new_hub_rows,
    new_link_rows,
    satellite_changes,
)
from marthouse.operators.windows import (
    first_per,
    latest_rows,
    streaks,
    symmetric_pairs,
)

__all__ = ["approx_quantile_score", "first_per", "global_row_number",
           "hashdiff", "hub_collisions", "hub_rows", "latest_rows", "link_key", "link_rows", "nearest_place",
           "new_hub_rows", "new_link_rows", "quantile_score", "satellite_changes", "streaks", "symmetric_pairs",
           "within_km_pairs"]
