"""Key salting to mitigate data skew in shuffle joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from mapslice.runtime import (
    hint_shuffle_join,
    broadcast_keys_if_small,
    stage,
    stage_with_count,
)

SALT_COLUMN = "key_salt"
ROWS_PER_KEY_SETTING = "spark.mapslice.rowsPerJoinKey"
_DEFAULT_ROWS_PER_KEY = 250_000


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides. Joining on it and ``join_keys`` gives the same matches as the unsalted join.

    Each key's left rows are split into salt buckets of about ``spark.mapslice.rowsPerJoinKey`` rows, and its right
    rows are replicated per bucket, so only skewed keys are duplicated. The salt is derived from a staged row id, so
    identical rows are also distributed and task retries assign the same salts.
    """
    rows_per_bucket = int(
        left.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(_DEFAULT_ROWS_PER_KEY))
    )
    left_with_ids = stage(
        left.withColumn(SALT_COLUMN, monotonically_increasing_id()), "numbered"
    )
    bucket_counts = left_with_ids.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_bucket).alias("n_shares")
    )
    skewed_keys, n_skewed = stage_with_count(
        bucket_counts.where("n_shares > 1"), "crowded"
    )
    if not n_skewed:
        return left_with_ids.withColumn(SALT_COLUMN, lit(0)), hint_shuffle_join(
            right.withColumn(SALT_COLUMN, lit(0))
        )
    skewed_keys = broadcast_keys_if_small(skewed_keys, n_skewed)
    n_buckets = coalesce("n_shares", lit(1))
    left_salt = pmod(xxhash64(SALT_COLUMN), n_buckets)
    right_salts = explode(sequence(lit(0), n_buckets - 1))
    return (
        left_with_ids.join(skewed_keys, list(join_keys), "left").select(
            *left.columns, left_salt.alias(SALT_COLUMN)
        ),
        hint_shuffle_join(
            right.join(skewed_keys, list(join_keys), "left").select(
                *right.columns, right_salts.alias(SALT_COLUMN)
            )
        ),
    )
