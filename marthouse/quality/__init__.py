"""Constraint checks returning offending rows."""

from marthouse.quality.checks import (
    DataQualityError,
    check_references,
    check_schema,
    check_unique,
    fail_on_rows,
)

__all__ = ["DataQualityError", "check_references", "check_schema", "check_unique",
           "fail_on_rows"]
