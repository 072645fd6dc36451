"""Jobs over the number feed: map, filter, expansions, running sums and a text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.operators import transforms
from eventkit.operators.prefix import running_aggregate, value_chunk
from eventkit.session import new_work_dir
from eventkit.sources.sequence import sequence_source as _range
from eventkit.sources.sinks import hour_bucket, write_text_bucketed
from eventkit.sources.tables import numbers

# Feed positions per chunk of the running sums (seq is a unique feed position).
FEED_CHUNK = 1 << 16
SEQUENCE_LOW = 1
SEQUENCE_HIGH = 100


def numbers_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number with twice and ten times its value; nulls stay null."""
    return transforms.map_project(numbers(spark, data_dir),
                                  {"doubled": F.col("n") * 2, "times_ten": F.col("n") * 10},
                                  keep=["seq", "n"])


NUMBERS_DOUBLED_SQL = "SELECT seq, n, n * 2 AS doubled, n * 10 AS times_ten FROM numbers"


def numbers_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers whose double equals zero (only zero); the predicate is the job's parameter."""
    return transforms.filter_rows(numbers(spark, data_dir), F.col("n") * 2 == 0).select("seq", "n")


NUMBERS_FILTERED_SQL = "SELECT seq, n FROM numbers WHERE n * 2 = 0"


def numbers_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number n expanded to k = 1..n; numbers below one give nothing."""
    return transforms.expand_range(numbers(spark, data_dir), "n", keep=["seq", "n"], name="k")


NUMBERS_RANGES_SQL = """
SELECT seq, n, k::BIGINT AS k FROM numbers, range(1, n + 1) AS r(k) WHERE n >= 1
"""


def numbers_parity_running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum per parity (even/odd) in feed order.

    Two keys hold all rows, so each parity is cut into chunks of feed positions and the
    running sum is assembled from per-chunk totals.
    """
    feed = numbers(spark, data_dir).where(F.col("n").isNotNull()).select("seq", "n")
    feed = feed.withColumn("parity", F.when(F.col("n") % 2 == 0, "even").otherwise("odd"))
    out = running_aggregate(feed, ["parity"], ["seq"], value_chunk("seq", FEED_CHUNK),
                            sums={"running_sum": F.col("n")})
    return out.select("seq", "n", "parity", "running_sum")


NUMBERS_PARITY_RUNNING_SUMS_SQL = """
SELECT seq, n, parity,
       sum(n) OVER (PARTITION BY parity ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM (SELECT seq, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
      FROM numbers WHERE n IS NOT NULL)
"""


def expand_to_text(df: DataFrame) -> DataFrame:
    """Rows (seq, factor, value, bucket): n and n * 1000 per number, bucketed by arrival hour."""
    expanded = transforms.expand_fixed(df.withColumn("bucket", hour_bucket("arrival_ts")), "n",
                                       [1, 1000], keep=["seq", "bucket"])
    return expanded.select("seq", "factor", "value", "bucket")


def numbers_expand_to_text(spark: SparkSession, data_dir: str, out_path: str | None = None
                           ) -> DataFrame:
    """Expand each number to n and n*1000 and write the values as text lines into hourly
    folders of arrival time; returns the rows written."""
    rows = expand_to_text(numbers(spark, data_dir))
    path = out_path or new_work_dir(spark, "numbers_text") + "/lines"
    write_text_bucketed(rows, "value", "bucket", path)
    return rows


NUMBERS_EXPAND_TO_TEXT_SQL = """
SELECT seq, f AS factor, n * f AS value, strftime(arrival_ts, '%Y-%m-%d--%H') AS bucket
FROM numbers, (VALUES (1), (1000)) AS t(f) WHERE n IS NOT NULL
"""


def sequence_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integers 1..100 as a parallel source (no table is read)."""
    return _range(spark, SEQUENCE_LOW, SEQUENCE_HIGH)
