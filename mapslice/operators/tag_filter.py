"""Filter features by tagset. Hundreds of tagsets are evaluated in one scan, without a shuffle."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    try_element_at,
    when,
)

from mapslice import schema
from mapslice.functions.arrays import array_where
from mapslice.functions.text import normalise_like_pattern, sql_string
from mapslice.runtime import literal_table, union_all
from mapslice.sources.tagsets import Rule, Tagset

log = logging.getLogger(__name__)

_PREDICATES_PER_SCAN = 250


@dataclass(frozen=True)
class MatchOptions:
    """Options for combining a tagset's rules. The defaults follow SQL null semantics and operator precedence.

    keep_nulls: exclude-by-value rules keep rows whose tag is null. By default those rows are dropped, which the
        presets for single boundary levels rely on to exclude boundaries that have no level.
    exclusions_win: exclusions apply to every row. By default, if a tagset includes both by presence and by value,
        rows included by presence are exempt.
    ignore_no: ``tag=no`` does not count as presence.
    """

    keep_nulls: bool = False
    exclusions_win: bool = False
    ignore_no: bool = False


DEFAULT_MATCH_OPTIONS = MatchOptions()
ROAD_MATCH_OPTIONS = MatchOptions(keep_nulls=True, exclusions_win=True)
DOCUMENTED_MATCH_OPTIONS = MatchOptions(
    keep_nulls=True, exclusions_win=True, ignore_no=True
)


def rule_matches(rule: Rule, ignore_no: bool = False) -> Column:
    """Build the predicate for one rule. A value rule evaluates to null when its tag is null."""
    column = f"`{schema.tag_column(rule.tag)}`"
    if rule.values:
        patterns = (
            sql_string(normalise_like_pattern(f"%{value}%")) for value in rule.values
        )
        return expr(" OR ".join(f"{column} ILIKE {pattern}" for pattern in patterns))
    is_present = col(column).isNotNull()
    return is_present & (col(column) != "no") if ignore_no else is_present


def matches_tagset(
    tagset: Tagset, options: MatchOptions = DEFAULT_MATCH_OPTIONS
) -> Column:
    """Build a predicate that tests stacked features against a tagset. It never evaluates to null.

    Rules on tags that a layer cannot be filtered by are skipped for that layer, with a warning.
    """

    @cache
    def matches_any(rules: tuple[Rule, ...], if_null: bool = False) -> Column:
        predicates = [rule_matches(rule, options.ignore_no) for rule in rules]
        return (
            coalesce(reduce(or_, predicates), lit(if_null))
            if predicates
            else lit(False)
        )

    def build_predicate(layer_tagset: Tagset) -> Column:
        not_excluded = ~matches_any(layer_tagset.exclude, not options.keep_nulls)
        by_presence = tuple(rule for rule in layer_tagset.include if not rule.values)
        by_value = tuple(rule for rule in layer_tagset.include if rule.values)
        if by_presence and by_value and not options.exclusions_win:
            return matches_any(by_presence) | (matches_any(by_value) & not_excluded)
        return (
            matches_any(layer_tagset.include) & not_excluded
            if layer_tagset.include
            else not_excluded
        )

    layers_by_rules: dict[Tagset, list[str]] = {}
    for layer in schema.LAYERS:
        layers_by_rules.setdefault(tagset.for_layer(layer), []).append(layer)
    for layer_tagset, layers in layers_by_rules.items():
        if skipped := sorted(
            {rule.tag for rule in tagset.rules}
            - {rule.tag for rule in layer_tagset.rules}
        ):
            log.warning(
                "tagset %r: rules on %s do not apply to %s",
                tagset.name,
                ", ".join(skipped),
                ", ".join(layers),
            )
    return reduce(
        or_,
        [
            col("geom_layer").isin(layers) & build_predicate(rules)
            for rules, layers in layers_by_rules.items()
        ],
    )


def filter_by_tagset(
    features: DataFrame, tagset: Tagset, options: MatchOptions = DEFAULT_MATCH_OPTIONS
) -> DataFrame:
    return features.where(matches_tagset(tagset, options))


def matching_tagset_names(
    tagsets: Sequence[Tagset], options: MatchOptions = DEFAULT_MATCH_OPTIONS
) -> list[Column]:
    """Return the names of the tagsets a row matches, as one array column per scan's batch of tagsets."""
    return [
        array_where(
            (matches_tagset(tagset, options), tagset.name) for tagset in batch
        ).cast("array<string>")
        for batch in _batch_predicates(tagsets)
    ]


def _batch_predicates(predicates: Sequence) -> list[Sequence]:
    return list(batched(predicates, _PREDICATES_PER_SCAN)) or [()]


def apply_tagsets(
    features: DataFrame,
    tagsets: Sequence[Tagset],
    options: MatchOptions = DEFAULT_MATCH_OPTIONS,
) -> DataFrame:
    """Return one row per feature and matching tagset, with the tagset name in the ``tagset`` column."""
    with_matches = union_all(
        features.withColumn("tagset", names)
        for names in matching_tagset_names(tagsets, options)
    )
    return with_matches.withColumn("tagset", explode_outer("tagset")).where(
        "tagset IS NOT NULL"
    )


def count_rule_matches(features: DataFrame, tagsets: Sequence[Tagset]) -> DataFrame:
    """Count rows matched and rows dropped for a null tag, per tagset, layer and rule. Omit rules with no effect."""
    numbered_rules = [
        (
            tagset.name,
            rule_no,
            "include" if rule_no <= len(tagset.include) else "exclude",
            rule,
        )
        for tagset in tagsets
        for rule_no, rule in enumerate(tagset.rules, 1)
    ]
    predicate_ids = {
        rule: i
        for i, rule in enumerate(dict.fromkeys(rule for *_, rule in numbered_rules))
    }
    rules = literal_table(
        features.sparkSession,
        [
            (
                name,
                rule_no,
                action + ("ByValue" if rule.values else "ByPresence"),
                rule.tag,
                layer,
                predicate_ids[rule],
            )
            for name, rule_no, action, rule in numbered_rules
            for layer in schema.LAYERS
            if rule.tag in schema.filterable_tags(layer)
        ],
        "tagset string, rule_no int, rule_kind string, tag_key string, geom_layer string, test_no int",
    )

    def evaluate_batch(batch: Sequence[Rule], offset: int) -> DataFrame:
        evaluated = features.select(
            "geom_layer",
            posexplode(array(*map(rule_matches, batch)).cast("array<boolean>")),
        )
        return evaluated.selectExpr(
            "geom_layer", f"pos + {offset} AS test_no", "col AS holds"
        )

    return (
        union_all(
            evaluate_batch(batch, batch_no * _PREDICATES_PER_SCAN)
            for batch_no, batch in enumerate(_batch_predicates(list(predicate_ids)))
        )
        .groupBy("geom_layer", "test_no")
        .agg(
            count_if("holds").alias("n_matched"),
            count_if(isnull("holds")).alias("n_missing"),
        )
        .join(rules, ["geom_layer", "test_no"])
        .selectExpr(
            *rules.columns[:-1],
            "n_matched",
            "if(rule_kind = 'excludeByValue', n_missing, 0) AS n_missing",
        )
        .where("n_matched + n_missing > 0")
    )


def check_tagsets(
    features: DataFrame, valid_tagsets: Sequence[Tagset], invalid_names: Iterable[str]
) -> DataFrame:
    """Report rule counts, matching row counts and whether all include rules are skipped, per tagset and layer."""
    report_rows = [
        (name, layer, False, None, None, None)
        for name in invalid_names
        for layer in schema.LAYERS
    ]
    for tagset in valid_tagsets:
        for layer in schema.LAYERS:
            layer_tagset = tagset.for_layer(layer)
            all_includes_skipped = bool(tagset.include) and not layer_tagset.include
            report_rows.append(
                (
                    tagset.name,
                    layer,
                    True,
                    len(layer_tagset.rules),
                    len(tagset.rules) - len(layer_tagset.rules),
                    all_includes_skipped,
                )
            )
    report = literal_table(
        features.sparkSession,
        report_rows,
        "tagset string, geom_layer string, is_valid boolean, rules_used int, rules_skipped int, includes_lost boolean",
    )
    # The outer explode gives each feature exactly one row with position 0 or null, so one pass computes both counts.
    scans = enumerate(matching_tagset_names(valid_tagsets))
    counts = (
        union_all(
            features.select("geom_layer", lit(n).alias("scan"), names.alias("passed"))
            for n, names in scans
        )
        .select(
            "geom_layer", "scan", posexplode_outer("passed").alias("position", "tagset")
        )
        .groupBy("geom_layer", "tagset")
        .agg(
            count("*").alias("n_kept"),
            expr("count_if(scan = 0 AND coalesce(position, 0) = 0) AS n_first"),
        )
        .groupBy("geom_layer")
        .agg(
            F.sum("n_first").alias("n_rows"),
            expr(
                "map_from_entries(collect_list(struct(tagset, n_kept)) FILTER (WHERE tagset IS NOT NULL)) AS kept"
            ),
        )
    )
    is_valid = col("is_valid")
    return report.join(counts, "geom_layer", "left").select(
        *report.columns,
        when(is_valid, coalesce("n_rows", lit(0))).alias("n_rows"),
        when(is_valid, coalesce(try_element_at("kept", "tagset"), lit(0))).alias(
            "n_kept"
        ),
    )
