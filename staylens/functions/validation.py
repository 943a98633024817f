"""Validation of raw pricing requests, as column expressions.

Each numeric field arrives as typed text.  After trimming spaces, counts must
be digits only and bathrooms digits with an optional decimal part.  The
first failing field, in the order accommodates, bathrooms, bedrooms, gives
the reason: ``missing_<field>`` when null or empty, ``bad_<field>`` when not
of the expected form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_PATTERN = r"\A[0-9]+\z"
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
# Numeric request fields in checking order, with their pattern and type.
NUMERIC_FIELDS = (
    ("accommodates", COUNT_PATTERN, "int"),
    ("bathrooms", DECIMAL_PATTERN, "double"),
    ("bedrooms", COUNT_PATTERN, "int"),
)
TEXT_FIELDS = ("property_type", "country", "room_type")
VALID = "valid"
REJECTED = "rejected"


def _state(name: str, pattern: str, dtype: str) -> tuple[Column, Column]:
    """(problem, value) of one field: problem is null when the field passes."""
    text = F.trim(F.col(name))
    value = F.when(text.rlike(pattern), text.try_cast(dtype))
    problem = (F.when(text.isNull() | (text == ""), F.lit(f"missing_{name}"))
               .when(value.isNull(), F.lit(f"bad_{name}")))
    return problem, value


def validated(requests: DataFrame) -> DataFrame:
    """Parsed fields, ``status`` and the first failing ``reason`` of each request row."""
    problems = []
    out = [F.col("request_id"), F.col("requested_at")]
    for name, pattern, dtype in NUMERIC_FIELDS:
        problem, value = _state(name, pattern, dtype)
        problems.append(problem)
        out.append(value.alias(name))
    out += [F.trim(F.col(c)).alias(c) for c in TEXT_FIELDS]
    reason = F.coalesce(*problems)
    out += [F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status"),
            reason.alias("reason")]
    return requests.select(*out)
