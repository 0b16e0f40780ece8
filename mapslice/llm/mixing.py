"""Mix data sources to target weights using capped water-filling.

A word budget is allocated across sources in proportion to their weights. Sources that would exceed the epoch limit are
capped, and the excess is redistributed until no source is above its cap. Each document is then included once per full
epoch of its source, and a seeded sample covers the remaining fractional epoch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from mapslice.llm.columns import (
    look_up,
    add_group_row_number,
    unique_column_name,
    text_or_empty,
)
from mapslice.runtime import stage, stage_lookup, stage_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BAND_BITS = (8, 16, 64)


def word_count() -> Column:
    """Return an expression that counts a document's words, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's ``size`` and number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    ``docs`` must have a ``source`` column, and ``weights`` has columns ``(source, weight)``. Null is treated as a
    regular source, multiple weights for a source are summed, and sources without a positive weight get no copies. The
    budget is ``budget_share`` times the total size. ``size`` defaults to the word count, which is 0 for a null text.

    Each source is within half a document of its target. The mix is deterministic for the same rows and seed, regardless
    of partitioning. Duplicate rows count individually; if the sampling cutoff falls among them, only as many as needed
    are selected. Empty input returns an empty result. Existing columns with the four output names are overwritten.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    docs = docs.withColumn(
        "size", greatest(word_count() if size is None else size, lit(0)).cast("bigint")
    )
    row_hash = xxhash64(lit(seed), "source", "doc_id", "size")
    hashes = stage(docs.select("source", "size", row_hash.alias("draw")), "draws")
    targets = _allocate_targets(hashes, weights, budget_share, max_epochs)
    plans = stage_lookup(
        look_up(targets, col("key"), _find_sampling_cutoffs(hashes, targets), "cut"),
        "mix",
        octet_length("key"),
    )

    plan_col = unique_column_name(docs, "plan")
    row_num_col = unique_column_name(docs, "number")
    planned = look_up(docs, col("source"), plans, plan_col)
    cutoff = col(plan_col)["cut"]
    if plans.where("cut.n_taken BETWEEN 1 AND cut.n_rows - 1").isEmpty():
        planned = planned.withColumn(row_num_col, lit(1))
    else:
        at_cutoff = row_hash.eqNullSafe(cutoff["draw"])
        tied_rows = add_group_row_number(
            planned.where(at_cutoff), row_hash, row_num_col
        )
        planned = (
            planned.where(~at_cutoff).withColumn(row_num_col, lit(1)).union(tied_rows)
        )
    is_sampled = (row_hash < cutoff["draw"]) | (
        (row_hash == cutoff["draw"]) & (col(row_num_col) <= cutoff["n_taken"])
    )
    return planned.withColumns(
        {
            "source_size": col(plan_col)["source_size"],
            "target": col(plan_col)["target"],
            "copies": col(plan_col)["epochs"] + when(is_sampled, 1).otherwise(0),
        }
    ).drop(plan_col, row_num_col)


def explode_epochs(planned: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, with a 1-based ``epoch`` column."""
    return planned.where("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1).cast("bigint"), "copies"))
    )


def _allocate_targets(
    hashes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return ``source_size``, ``target``, full ``epochs`` and remaining words (``left``) for each source ``key``."""
    sources, metrics = stage_with_metrics(
        hashes.select("source", "size")
        .unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy(col("source").alias("key"))
        .agg(
            F.sum("size").alias("source_size"),
            expr("greatest(nanvl(sum(weight), 0D), 0D) AS weight"),
        )
        .where("source_size IS NOT NULL"),
        "sources",
        total=F.sum("source_size"),
    )
    budget = budget_share * (metrics["total"] or 0)
    cap = col("source_size") * max_epochs
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * budget_per_weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        budget_per_weight = (budget - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped
    return (
        sources.withColumn(
            "target", least(cap.cast("double"), col("weight") * budget_per_weight)
        )
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("left", expr("target - epochs * source_size"))
    )


def _find_sampling_cutoffs(hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the hash cutoff (``draw``) that ends the fractional epoch for each source ``key``.

    ``n_rows`` is the number of rows tied at the cutoff, and ``n_taken`` is how many of them to sample. Hashes are
    bucketed by progressively longer bit prefixes to avoid a running total over all rows of a source.
    """
    cutoffs = targets.where("left > 0").selectExpr("key", "left", "0 AS band")
    parent_bucket = lit(0)
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("band")
    ) - col("words")
    for n_bits in _BAND_BITS:
        bucket = shiftright("draw", 64 - n_bits)
        cutoffs = (
            look_up(
                hashes,
                col("source"),
                stage_lookup(cutoffs, "bands", octet_length("key")),
                "wanted",
            )
            .where(parent_bucket == col("wanted.band"))
            .groupBy(
                col("source").alias("key"),
                col("wanted.left").alias("left"),
                bucket.alias("band"),
            )
            .agg(F.sum("size").alias("words"), count("*").alias("n_rows"))
            .withColumn("left", col("left") - preceding_words)
            .where("left > 0 AND left <= words")
        )
        parent_bucket = bucket
    return cutoffs.selectExpr(
        "key",
        "band AS draw",
        "n_rows",
        "CAST(round(left / words * n_rows) AS bigint) AS n_taken",
    )
