"""Correlation matrices, histograms and the density curve of the listing
export, the numbers behind the project's heatmaps and distribution plots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.expressions import log1p_value
from staylens.operators import stats
from staylens.operators.clean import filter_below
from staylens.sources.tables import raw_listings

# Identifiers are numeric but carry no quantity, so the heatmaps leave them out.
ID_COLUMNS = ("listing_id", "host_id")
DEFAULT_PRICE_CAP = 500


def _measure_columns(df: DataFrame) -> list[str]:
    return stats.numeric_names(df, exclude=ID_COLUMNS)


def pearson_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every numeric column pair, each over its own complete rows."""
    raw = raw_listings(spark, folder)
    return stats.pearson_matrix(raw, _measure_columns(raw))


def spearman_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman r of every numeric column pair, ranked within the pair's complete rows."""
    raw = raw_listings(spark, folder)
    return stats.spearman_matrix(raw, _measure_columns(raw))


def price_histogram(spark: SparkSession, folder: str, bins: int = 36) -> DataFrame:
    """Equal-width histogram of every non-null price."""
    return stats.histogram(raw_listings(spark, folder), "price", bins)


def capped_price_histogram(spark: SparkSession, folder: str, limit: int = DEFAULT_PRICE_CAP,
                           bins: int = 36) -> DataFrame:
    """Histogram of prices strictly below ``limit``."""
    return stats.histogram(filter_below(raw_listings(spark, folder), "price", limit), "price", bins)


def log_price_histogram(spark: SparkSession, folder: str, bins: int = 36) -> DataFrame:
    """Histogram of ln(1 + price), the target of the log models."""
    raw = raw_listings(spark, folder)
    return stats.histogram(raw.select(log1p_value("price").alias("log1p_price")), "log1p_price", bins)


def price_density_curve(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of price on an even grid of ``points``."""
    return stats.kernel_density(raw_listings(spark, folder), "price", points)


def _histogram_sql(values: str, bins: int = 36) -> str:
    return f"""
WITH vals AS ({values}),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM vals),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / {float(bins)})) + 1, {bins}) END AS bin,
         count(*) AS cnt
  FROM vals, st GROUP BY 1
),
grid AS (SELECT unnest(range(1, CASE WHEN hi = lo THEN 1 ELSE {bins} END + 1)) AS bin, lo, hi, n FROM st WHERE n > 0)
SELECT grid.bin::INT AS bin,
       lo + (grid.bin - 1) * CASE WHEN hi = lo THEN 0.0 ELSE (hi - lo) / {float(bins)} END AS lower,
       lo + (grid.bin - 1) * CASE WHEN hi = lo THEN 0.0 ELSE (hi - lo) / {float(bins)} END
          + CASE WHEN hi = lo THEN 0.0 ELSE (hi - lo) / {float(bins)} END AS upper,
       coalesce(cnt, 0)::BIGINT AS count,
       CASE WHEN hi <> lo THEN coalesce(cnt, 0) / (n * ((hi - lo) / {float(bins)})) END::DOUBLE AS density
FROM grid LEFT JOIN binned ON grid.bin = binned.bin
"""


PRICE_HISTOGRAM_SQL = _histogram_sql("SELECT price::DOUBLE AS v FROM raw_listings WHERE price IS NOT NULL")
CAPPED_PRICE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT price::DOUBLE AS v FROM raw_listings WHERE price IS NOT NULL AND price < 500")
LOG_PRICE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT ln(1 + price) AS v FROM raw_listings WHERE price IS NOT NULL AND price > -1")

PRICE_DENSITY_CURVE_SQL = """
WITH vals AS (SELECT price::DOUBLE AS v FROM raw_listings WHERE price IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
              stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h FROM vals),
grid AS (
  SELECT p AS point, (lo - 3 * h) + (p - 1) * (((hi + 3 * h) - (lo - 3 * h)) / 199.0) AS x, n, h
  FROM st, range(1, 201) t(p) WHERE h > 0
)
SELECT point::INT AS point, x,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, vals GROUP BY point, x, n, h
"""

PEARSON_CORRELATION_MATRIX_SQL_TEMPLATE = """
SELECT '{a}' AS x_column, '{b}' AS y_column, regr_count({b}, {a})::BIGINT AS pairs,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r
FROM (SELECT CASE WHEN NOT isnan({a}::DOUBLE) THEN {a}::DOUBLE END AS {a},
             CASE WHEN NOT isnan({b}::DOUBLE) THEN {b}::DOUBLE END AS {b} FROM raw_listings)
"""

SPEARMAN_CORRELATION_MATRIX_SQL_TEMPLATE = """
SELECT '{a}' AS x_column, '{b}' AS y_column, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 1e-9 AND var_pop(ry) > 1e-9
            THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS r
FROM (
  SELECT (rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) - 1 + rank() OVER (ORDER BY x)) / 2.0 AS rx,
         (rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) - 1 + rank() OVER (ORDER BY y)) / 2.0 AS ry
  FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM raw_listings
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE))
)
"""

# The numeric measure columns of the raw export, in table order.
MEASURE_COLUMNS = [
    "host_total_listings_count", "longitude", "accommodates", "bathrooms", "bedrooms", "price",
    "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value", "reviews_per_month",
]

PEARSON_CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    PEARSON_CORRELATION_MATRIX_SQL_TEMPLATE.format(a=a, b=b) for a, b in stats.pair_list(MEASURE_COLUMNS))
SPEARMAN_CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    SPEARMAN_CORRELATION_MATRIX_SQL_TEMPLATE.format(a=a, b=b) for a, b in stats.pair_list(MEASURE_COLUMNS))
