"""Marts and loads built from the operators: one module per business area.

Several queries come with a DuckDB statement of what they return, stored as
``<query>.sql`` beside the code; ``statement(name)`` reads one.
"""

from __future__ import annotations

from pathlib import Path


def statement(name: str) -> str:
    """The SQL text stored beside the marts for query ``name``."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Every stored statement by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(Path(__file__).parent.glob("*.sql"))}
