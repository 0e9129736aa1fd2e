"""Join helpers that handle key skew and limit broadcast size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.session import BROADCAST_ROWS, ConfigLimit

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = ConfigLimit("spark.fleetlife.hotKeyRows", 100_000, least=1)
# Any key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Run an inner or left join where `left` may be arbitrarily skewed and `right` has few rows per key.

    Hot keys in `left` are salted by hashing the `salt_by` column, and the matching rows in `right` are
    replicated for each salt. If `right` has one row per key with that key's row count in `left`, pass the
    column name as `count` to skip the aggregation.
    """
    hot_key_threshold = HOT_KEY_ROWS.of(left)
    key_counts = (
        right.select(key, F.col(count).alias("count"))
        if count
        else left.groupBy(key).count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") > hot_key_threshold)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(
            key, F.ceil(F.col("count") / hot_key_threshold).alias("n_salts")
        )
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted = left.join(salt_counts, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = right.join(salt_counts, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [key, "salt"], how)
        .drop("salt")
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is within the limit; otherwise leave it to be shuffled."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS.of(df) else df


def bounded_sample(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Sample up to `n_rows` rows of a narrow DataFrame by hashing a unique key, and add a broadcast hint."""
    return F.broadcast(df.orderBy(F.xxhash64(key), key).limit(n_rows))
