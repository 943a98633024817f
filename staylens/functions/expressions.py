"""Column expressions shared by the jobs.

Everything here builds a JVM-side Spark expression: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Inclusive hundred-wide price bands of the cleaning report, lowest first.
PRICE_BANDS: tuple[tuple[int, int, str], ...] = (
    (1, 100, "1-100"),
    (101, 200, "101-200"),
    (201, 300, "201-300"),
    (301, 400, "301-400"),
    (401, 500, "401-500"),
    (501, 600, "501-600"),
    (601, 700, "601-700"),
    (701, 800, "701-800"),
    (801, 900, "801-900"),
    (901, 999, "901-999"),
)

# Training weights of the weighted price model: (upper price bound, weight);
# the first bound a price does not exceed gives its weight.
WEIGHT_STEPS: tuple[tuple[int, int], ...] = (
    (100, 10),
    (200, 9),
    (300, 8),
    (400, 7),
    (500, 6),
    (600, 5),
    (700, 4),
    (800, 3),
    (900, 2),
)
DEFAULT_WEIGHT = 1


def col(name: str | Column) -> Column:
    """A column reference that tolerates spaces and dots in the name."""
    if isinstance(name, Column):
        return name
    return F.col("`" + name.replace("`", "``") + "`")


def present(name: str, dtype: T.DataType | None = None) -> Column:
    """True when the value is neither null nor, for floating types, NaN."""
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(schema: T.StructType, names: Sequence[str]) -> Column:
    """True when every named column is present in the sense of ``present``."""
    types = {f.name.lower(): f.dataType for f in schema.fields}
    cond = F.lit(True)
    for name in names:
        cond = cond & present(name, types[name.lower()])
    return cond


def null_flag(name: str) -> Column:
    """1 when the value is null, else 0 (NaN is a value here)."""
    return col(name).isNull().cast("int")


def price_band(name: str = "price", bands: Sequence[tuple[int, int, str]] = PRICE_BANDS) -> Column:
    """Label of the inclusive band holding the value; null outside every band."""
    c = col(name)
    expr = None
    for lo, hi, label in bands:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def band_weight(name: str = "price", steps: Sequence[tuple[int, int]] = WEIGHT_STEPS,
                default: int = DEFAULT_WEIGHT) -> Column:
    """Weight of the first step whose upper bound the value does not exceed.

    Values above the last bound, and null values, get ``default``.  Bounds must
    rise strictly, so that every step can be reached.
    """
    bounds = [hi for hi, _ in steps]
    if any(later <= earlier for earlier, later in zip(bounds, bounds[1:])):
        raise ValueError(f"weight bounds must rise strictly: {bounds}")
    c = col(name)
    expr = None
    for hi, weight in steps:
        expr = F.when(c <= hi, weight) if expr is None else expr.when(c <= hi, weight)
    return expr.otherwise(default).cast("int")


def log_value(name: str) -> Column:
    """Natural log; null for null, zero or negative input."""
    c = col(name)
    return F.when(c > 0, F.log(c.cast("double")))


def log1p_value(name: str) -> Column:
    """ln(1 + x); null for null input or x at most -1, so 0 maps to 0."""
    c = col(name)
    return F.when(c > -1, F.log1p(c.cast("double")))


def inverse_log(c: Column, kind: str) -> Column:
    """Undo ``log_value`` (kind 'log') or ``log1p_value`` (kind 'log1p')."""
    if kind == "log":
        return F.exp(c)
    if kind == "log1p":
        return F.expm1(c)
    raise ValueError(f"unknown log kind {kind!r}")


def ascii_text(name: str | Column) -> Column:
    """Each code point at or above 128 becomes one space; null stays null."""
    return F.regexp_replace(col(name), r"[^\x00-\x7F]", " ")


def hash_bucket(key: str | Column, seed: int | str, modulo: int) -> Column:
    """Portable seeded bucket of a key.

    The first eight hex digits of MD5('<seed>:<key as text>'), read as an
    unsigned 32-bit number, modulo ``modulo``.  The same rule in any SQL engine
    with MD5 gives the same buckets.
    """
    return hash_prefix(key, seed) % F.lit(modulo)


def hash_prefix(key: str | Column, seed: int | str) -> Column:
    """First eight hex digits of MD5('<seed>:<key>') as an unsigned number."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def key_text(name: str) -> Column:
    """A group key as text: integers as digits, doubles like '1.5' or '2.0'."""
    return col(name).cast("string")
