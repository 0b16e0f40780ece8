"""Traverse nested relations to any depth. Cycles and duplicate members are common and handled safely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from mapslice.operators import cleanup
from mapslice.operators.elements import (
    KEY,
    Elements,
    key_by_ref,
    filter_by_element_type,
    explode_relation_members,
)
from mapslice.runtime import (
    hint_shuffle_join,
    stage,
    stage_keys,
    stage_with_metrics,
    union_all,
)

_LINK_KEY = [*KEY, "ref"]
_TARGET_KEY = ["dataset", "ref"]


def _existing_members(
    relations: DataFrame, member_type: str, targets: DataFrame
) -> DataFrame:
    members = explode_relation_members(relations, member_type).select(_LINK_KEY)
    return members.join(
        hint_shuffle_join(key_by_ref(targets)), _TARGET_KEY, "left_semi"
    )


def descendants(relations: DataFrame) -> DataFrame:
    """Return ``(dataset, id, ref, depth)`` for each relation ``ref`` reachable from ``id``, at its minimum depth.

    Each iteration extends only the longest known paths by any known path, doubling the depth covered. Only newly
    discovered pairs are staged.
    """
    new_paths = (
        _existing_members(relations, "relation", relations)
        .distinct()
        .withColumn("depth", lit(1))
    )
    max_depth = 1
    path_dfs = []
    while True:
        new_paths, metrics = stage_with_metrics(
            new_paths, "descendants", deepest=F.max("depth")
        )
        known_paths = union_all(path_dfs := [*path_dfs, new_paths])
        if (metrics["deepest"] or 0) < max_depth:
            return known_paths
        extensions = known_paths.selectExpr(
            "dataset", "id AS ref", "ref AS beyond", f"depth + {max_depth} AS total"
        )
        extended = new_paths.where(col("depth") == max_depth).join(
            hint_shuffle_join(extensions), _TARGET_KEY
        )
        shortest = extended.groupBy(*KEY, col("beyond").alias("ref")).agg(
            F.min("total").alias("depth")
        )
        new_paths = shortest.join(
            hint_shuffle_join(known_paths), _LINK_KEY, "left_anti"
        )
        max_depth = max_depth * 2


def relation_closure(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Summarise each relation's transitive closure: ``n_descendants``, ``max_depth``, ``in_cycle`` and ``n_ways``.

    ``n_ways`` includes direct and nested member ways. Relations in a cycle share the same reachable set
    (``family``), so its ways are counted once, using the relation with the lowest id as the representative.
    """
    closure = descendants(relations).unionByName(
        relations.selectExpr(*KEY, "id AS ref", "0 AS depth")
    )
    hash_exprs = (
        f"bit_xor(if(ref != id OR depth = 0, xxhash64({seed}, ref), 0)) AS part{seed}"
        for seed in (1, 2)
    )
    summary = closure.groupBy(KEY).agg(
        expr("count_if(ref != id) AS n_descendants"),
        expr("max(if(ref != id, depth, 0)) AS max_depth"),
        expr("count_if(ref = id AND depth > 0) > 0 AS in_cycle"),
        expr(f"struct({', '.join(hash_exprs)}) AS family"),
    )
    summary = stage(summary, "closure")
    group_key = ["dataset", "family"]
    representatives = summary.groupBy(group_key).agg(F.min("id").alias("id"))
    member_ways = (
        _existing_members(relations, "way", ways)
        .selectExpr("dataset", "id AS ref", "ref AS way_id")
        .distinct()
    )
    way_counts = (
        closure.join(stage_keys(representatives, "families"), KEY)
        .join(hint_shuffle_join(member_ways), _TARGET_KEY)
        .groupBy(group_key)
        .agg(count_distinct("way_id").alias("n_ways"))
    )
    return summary.join(hint_shuffle_join(way_counts), group_key, "left").selectExpr(
        "dataset",
        "id AS relation_id",
        "n_descendants",
        "max_depth",
        "in_cycle",
        "coalesce(n_ways, 0) AS n_ways",
    )


def compute_hops_to_content(elements: Elements) -> DataFrame:
    """Compute ``hops``, each relation's shortest distance to a relation with an existing node or non-orphaned way.

    ``kept`` is true if such a relation is reachable. A row with a null ``ref`` holds the shortest distance found so
    far. Each iteration propagates distances from members to their parents and skips over members with a single
    outgoing edge (pointer jumping). This avoids row fan-out, and a long chain converges in logarithmically many steps.
    """
    orphans = filter_by_element_type(cleanup.list_orphans(elements), "relation")
    content_flags = elements.relations.join(
        hint_shuffle_join(orphans), KEY, "left"
    ).selectExpr(*KEY, "orphan_by_type IS NULL AS has_content")
    content_flags = stage_keys(content_flags, "support")
    orphan_relations = elements.relations.join(
        content_flags.where("NOT has_content"), KEY, "left_semi"
    )
    seeds = content_flags.where("has_content").selectExpr(
        *KEY, "CAST(NULL AS bigint) AS ref", "0L AS hops"
    )
    edges = (
        explode_relation_members(orphan_relations, "relation")
        .selectExpr(*_LINK_KEY, "1L AS hops")
        .unionByName(seeds)
    )
    distance = expr("if(ref IS NULL, hops, NULL)")
    previous_metrics = None
    while True:
        shortest = (
            edges.where("NOT ref <=> id")
            .groupBy(_LINK_KEY)
            .agg(F.min("hops").alias("hops"))
        )
        edges, metrics = stage_with_metrics(
            shortest, "hops", n_arrived=count(distance), total=F.sum(distance)
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
        member_state = edges.groupBy("dataset", col("id").alias("via")).agg(
            F.min(distance).alias("best"),
            count("ref").alias("n_open"),
            F.max("ref").alias("next_ref"),
            expr("max(if(ref IS NULL, NULL, hops)) AS next_hops"),
        )
        next_edges_sql = """array_compact(array(
            if(best IS NULL, NULL, struct(CAST(NULL AS bigint) AS ref, hops + best AS hops)),
            CASE WHEN n_open = 1 THEN struct(next_ref AS ref, hops + next_hops AS hops)
                 WHEN n_open > 1 THEN struct(via AS ref, hops AS hops) END))"""
        joined = edges.withColumnRenamed("ref", "via").join(
            hint_shuffle_join(member_state), ["dataset", "via"]
        )
        edges = edges.where("ref IS NULL").unionByName(
            joined.selectExpr(*KEY, f"inline({next_edges_sql})")
        )
    return content_flags.join(
        hint_shuffle_join(edges.where("ref IS NULL")), KEY, "left"
    ).selectExpr(
        "dataset",
        "id AS relation_id",
        "CAST(hops AS int) AS hops",
        "hops IS NOT NULL AS kept",
    )
