"""Size-bounded sharding using extendible hashing.

A document's bucket is identified by the leading bits of its key's hash. Starting from a single bucket, each bucket
splits on the next bit only while it exceeds the byte limit. A key's shard therefore depends only on the key and the
directory, and when the corpus grows, documents move only out of the shards that have to split.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    length,
    lit,
    lpad,
    octet_length,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from mapslice.llm.columns import (
    look_up,
    add_group_row_number,
    unique_column_name,
    text_or_empty,
)
from mapslice.runtime import (
    broadcast_keys_if_small,
    stage,
    stage_with_metrics,
    task_count,
)

HASH_BITS = 63
_EXTRA_PREFIX_BITS = 3


@dataclass(frozen=True)
class Directory:
    """Maps hash prefixes to buckets. Each level uses longer prefixes for slots still oversized in the previous level.

    A level consists of its prefix length and a table ``(key, bucket)``, where ``key`` is a prefix present in the data
    and ``bucket`` is ``(depth, prefix, overflows)``, or null if the lookup continues at the next level.
    """

    levels: list[tuple[int, DataFrame]]
    key: str
    max_bytes: int
    total_bytes: int
    overflows: bool


def _leading_bits(hash_col: Column, n_bits: int) -> Column:
    return shiftright(hash_col, HASH_BITS - n_bits)


def _key_hash(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - HASH_BITS)


def _text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint")


def build_directory(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> Directory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text or only one hash value.

    Each pass over the hashes and sizes resolves as many bits as the largest unresolved bucket is likely to need.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes, metrics = stage_with_metrics(
        docs.select(_key_hash(key).alias("hash"), _text_bytes().alias("n_bytes")),
        "sizes",
        total=F.sum("n_bytes"),
    )
    total_bytes = largest_bytes = metrics["total"] or 0
    levels, depth, overflows = [], 0, False
    while True:
        next_depth = min(
            HASH_BITS,
            depth + (largest_bytes // max_bytes).bit_length() + _EXTRA_PREFIX_BITS,
        )
        slots, metrics = stage_with_metrics(
            _resolve_bucket_depths(sizes, depth, next_depth, max_bytes),
            "directory",
            n_slots=count("*"),
            largest_open=F.max(when(col("bucket").isNull(), col("n_bytes"))),
            overflows=bool_or("bucket.overflows"),
        )
        slots = broadcast_keys_if_small(slots, metrics["n_slots"])
        levels.append((next_depth, slots.select("key", "bucket")))
        depth = next_depth
        largest_bytes = metrics["largest_open"]
        overflows = overflows or bool(metrics["overflows"])
        if largest_bytes is None:
            return Directory(levels, key, max_bytes, total_bytes, overflows)
        prefix_matches = _leading_bits(col("hash"), depth) == col("key")
        sizes = stage(
            sizes.join(slots.where("bucket IS NULL"), prefix_matches, "left_semi"),
            "sizes",
        )


def _resolve_bucket_depths(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``max_depth``-bit slot to its shortest prefix of ``min_depth`` or more bits that fits or can't split."""
    slots = sizes.groupBy(_leading_bits(col("hash"), max_depth).alias("key")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = slots.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    ).withColumn("prefix", expr(f"shiftright(key, {max_depth} - depth)"))
    candidate_buckets = (
        prefixes.groupBy("depth", "prefix")
        .agg(
            (F.sum("n_bytes") > max_bytes).alias("overflows"),
            (F.min("low") == F.max("high")).alias("one_hash"),
        )
        .where("one_hash OR NOT overflows")
        .selectExpr("depth", "prefix", "struct(depth, prefix, overflows) AS bucket")
    )
    return (
        prefixes.join(candidate_buckets, ["depth", "prefix"], "left")
        .groupBy("key")
        .agg(F.min("bucket").alias("bucket"), F.max("n_bytes").alias("n_bytes"))
    )


def assign_shards(docs: DataFrame, directory: Directory) -> DataFrame:
    """Add ``n_bytes``, the bucket's ``depth`` and ``prefix``, and the ``shard`` name, such as ``b0110``.

    ``docs`` must be the documents the directory was built from. Null texts count as zero bytes. Rows with the same key,
    including null, share a bucket. If they alone exceed the limit, splitting cannot separate them, so they go to
    overflow shards such as ``b0110-8x2``, the third shard of up to eight rows; this assignment is nondeterministic. A
    shard exceeds the limit only if a single text does. Empty input gives empty output, and existing columns with the
    four output names are overwritten.
    """
    bucket_col, slot_col, row_num_col = (
        unique_column_name(docs, name) for name in ("bucket", "slot", "number")
    )
    assigned = docs.withColumn(bucket_col, lit(None))
    for n_bits, slots in directory.levels:
        assigned = look_up(
            assigned, _leading_bits(_key_hash(directory.key), n_bits), slots, slot_col
        )
        assigned = assigned.withColumn(
            bucket_col, coalesce(bucket_col, f"{slot_col}.bucket")
        ).drop(slot_col)
    depth, prefix, overflows = (
        col(bucket_col)[field] for field in ("depth", "prefix", "overflows")
    )
    name = concat(lit("b"), lpad(F.bin(prefix), depth, lit("0")))
    assigned = assigned.withColumns(
        {"n_bytes": _text_bytes(), "depth": depth, "prefix": prefix, "shard": name}
    )
    if not directory.overflows:
        return assigned.drop(bucket_col)

    # Group rows of similar size into the same overflow pages so that pages are at least half full.
    max_rows = expr(f"greatest({directory.max_bytes}L DIV greatest(n_bytes, 1), 1)")
    rows_per_page = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(max_rows)) - 1
    )
    paged = add_group_row_number(
        assigned.where(overflows), concat_ws("-", "shard", rows_per_page), row_num_col
    )
    page = call_function("div", col(row_num_col) - 1, rows_per_page)
    paged = paged.withColumn(
        "shard", format_string("%s-%dx%d", "shard", rows_per_page, page)
    ).drop(row_num_col)
    return assigned.where(~overflows).union(paged).drop(bucket_col)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard under ``path``, which must not exist yet, and return the written rows."""
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes, key)
    sharded = assign_shards(docs, directory)
    n_tasks = task_count(spark, 2 * directory.total_bytes / max(max_bytes, 16 << 20))
    sharded.repartition(n_tasks, "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path)
