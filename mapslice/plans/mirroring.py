"""Queries that import, update and clean up mirrors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from mapslice import schema
from mapslice.functions import geometry
from mapslice.functions.tags import n_tags, ref_text, tag_text
from mapslice.jobs import sync
from mapslice.jobs.mirror import (
    CLEANUP_INTERVAL,
    FEATURE_TABLES,
    Mirror,
    Progress,
    collect_datasets,
)
from mapslice.operators import changes, cleanup, cut, features, hierarchy
from mapslice.operators.area_index import AreaIndex
from mapslice.operators.boundaries import select_boundaries, with_boundary_names
from mapslice.operators.elements import TYPED_KEY, Elements
from mapslice.operators.layers import stack_layers
from mapslice.plans import inputs, query
from mapslice.runtime import (
    literal_table,
    new_output_path,
    stage,
    stage_keys,
    staging_path,
    union_all,
)
from mapslice.sinks.tables import write_tables
from mapslice.sources.landing import unpack_downloads
from mapslice.sources.tables import read_elements, read_layer, read_table
from mapslice.store import Store

FIRST_NIGHT_CUTOFF = "TIMESTAMP '2021-03-10 00:00:00Z'"


def _written(elements: Elements) -> Elements:
    tables = {
        f"map_{element_type}s": df
        for element_type, df in zip(schema.ELEMENT_TYPES, elements)
    }
    return Elements(
        *write_tables(
            tables, new_output_path(elements.nodes.sparkSession, "elements")
        ).values()
    )


@query
def sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each downloaded area from its snapshot and diffs, and report its progress and table sizes."""
    return sync.sync_mirror(*inputs.downloads(spark, data_dir)).report


@query
def resume_sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a mirror from downloads fetched before the cutoff, resume with all downloads, and report both runs."""
    mirror_dir = new_output_path(spark, "mirror")
    landing_dir = staging_path(spark, "landing")
    listings = []
    reports = []
    downloads = read_table(spark, data_dir, "landed_files")
    pages = read_table(spark, data_dir, "feed_pages")
    before_cutoff = expr(f"fetched_at < {FIRST_NIGHT_CUTOFF}")
    for run_no, download_filter, page_filter in (
        (1, before_cutoff, before_cutoff),
        (2, ~before_cutoff, lit(True)),
    ):
        listings.append(unpack_downloads(downloads.where(download_filter), landing_dir))
        result = sync.sync_mirror(
            Mirror(spark, mirror_dir), union_all(listings), pages.where(page_filter)
        )
        area_col, dataset_col, *progress_cols = result.report.columns
        imported = literal_table(
            spark,
            [(name, True) for name in result.imported],
            "dataset string, imported boolean",
        )
        report = result.report.join(imported, dataset_col, "left").fillna(
            False, "imported"
        )
        report = report.select(
            lit(run_no).alias("run_no"),
            area_col,
            dataset_col,
            "imported",
            *progress_cols,
        )
        reports.append(stage(report, "report"))
    return union_all(reports)


@query
def import_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded snapshots into seven tables per area and report which areas failed to load."""
    return sync.import_snapshots(*inputs.downloads(spark, data_dir))


@query
def update_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending changes to the stored mirrors and run cleanup where it is due."""
    return inputs.create_mirror(spark, data_dir).update(
        read_table(spark, data_dir, "map_changes")
    )


@query
def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored layers from pending changes and list added, removed and rebuilt features."""
    mirror = inputs.create_mirror(spark, data_dir)
    old_layers = mirror.layers()
    affected = mirror.catch_up(read_table(spark, data_dir, "map_changes")).affected
    join_keys = ["dataset", "geom_layer", "osm_id"]

    def select_affected(layers: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            df.selectExpr(
                "dataset", f"'{layer}' AS geom_layer", "osm_id", "name", "geom"
            ).join(
                features.feature_keys(affected, layer),
                ["dataset", "osm_id"],
                "left_semi",
            )
            for layer, df in layers.items()
        )

    extent = geometry.extent()
    min_bounds = [extent[name].alias(name) for name in ("xmin", "ymin")]
    before = select_affected(old_layers).selectExpr(*join_keys, "true AS existed")
    after = select_affected(mirror.layers()).select(
        *join_keys, "name", geometry.n_vertices(), *min_bounds
    )
    outcome = "CASE WHEN n_vertices IS NULL THEN 'removed' WHEN existed THEN 'rebuilt' ELSE 'added' END AS outcome"
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys, outcome, "name", "n_vertices", "xmin", "ymin"
    )


@query
def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes into the element tables, write the result, and list every element."""
    latest_changes = stage_keys(
        changes.get_latest_changes(inputs.pending_changes(spark, data_dir)), "changes"
    )
    merged = _written(
        changes.apply_changes(read_elements(spark, data_dir), latest_changes)
    ).stacked()
    return merged.select(
        *TYPED_KEY, "version", "edited_at", "uid", "lon", "lat", ref_text(), tag_text()
    )


@query
def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an update by reducing pending changes to one net change per element."""
    return changes.compute_net_changes(
        read_elements(spark, data_dir), inputs.pending_changes(spark, data_dir)
    )


@query
def changed_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the provinces whose extracts are invalidated by pending changes."""
    index = inputs.level_index(spark, data_dir, "province")
    counts = changes.count_changes_by_area(
        read_elements(spark, data_dir), inputs.pending_changes(spark, data_dir), index
    )
    return with_boundary_names(
        counts, read_table(spark, data_dir, "boundaries")
    ).select(
        "boundary_id",
        "boundary_name",
        "boundary_country",
        "node_changes",
        "way_changes",
        "last_edit",
    )


@query
def cleanup_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune orphans and write the compacted element tables in one commit, then count retained and deleted rows."""
    elements = read_elements(spark, data_dir)
    datasets = collect_datasets(elements.stacked())
    mirror = Mirror(spark, new_output_path(spark, "mirror"), with_features=False)
    mirror.load(elements, dict.fromkeys(datasets, Progress()), prune=datasets)
    counts_before = (
        elements.stacked()
        .groupBy("dataset")
        .agg(
            expr("count_if(element_type = 'way') AS ways"),
            expr("count_if(element_type = 'relation') AS relations"),
        )
    )
    return counts_before.join(mirror.row_counts(datasets), "dataset").selectExpr(
        "dataset",
        "n_nodes",
        "n_ways AS ways_kept",
        "ways - n_ways AS ways_deleted",
        "n_relations AS relations_kept",
        "relations - n_relations AS relations_deleted",
    )


@query
def cleanup_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mirrors are due for cleanup on their next update, which will make it take longer."""
    state = read_table(spark, data_dir, "mirror_state")
    map_changes = read_table(spark, data_dir, "map_changes")
    return changes.check_cleanup_due(state, map_changes, CLEANUP_INTERVAL)


@query
def list_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a cleanup by listing the ways and relations that either orphan rule would delete."""
    return cleanup.list_orphans(read_elements(spark, data_dir))


@query
def prune_relations_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which relations a cleanup would retain if it resolved nested relations transitively."""
    return hierarchy.compute_hops_to_content(read_elements(spark, data_dir))


@query
def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ways and relations with dangling references and count the references another mirror could resolve."""
    return cleanup.audit_references(read_elements(spark, data_dir))


@query
def cut_country_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one country's raw elements, with complete ways, to separate tables and report why each was selected."""
    elements = read_elements(spark, data_dir)
    index = AreaIndex.build(
        select_boundaries(inputs.boundaries(spark, data_dir), "country", inputs.COUNTRY)
    )
    selected_keys = cut.select_element_keys(elements, index)
    return cut.with_selection_reasons(
        _written(elements.only(selected_keys)), selected_keys
    )


@query
def compact_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the layers, compact the first dataset and then the rest, and read the rows back."""
    layers = {
        f"{layer}s": read_layer(spark, data_dir, layer) for layer in schema.LAYERS
    }
    store = Store(
        spark,
        new_output_path(spark, "layers"),
        {table: FEATURE_TABLES[table] for table in layers},
    )
    datasets = collect_datasets(
        union_all(df.select("dataset") for df in layers.values())
    )
    store.replace(layers, dict.fromkeys(datasets, {}))
    for batch in (datasets[:1], datasets[1:]):
        store.compact(dict.fromkeys(batch, {}))
    store.reclaim()
    stored = stack_layers({layer: store.read(f"{layer}s") for layer in schema.LAYERS})
    return stored.select(
        "dataset",
        "geom_layer",
        "osm_id",
        "name",
        "z_order",
        n_tags(stored),
        geometry.n_vertices(),
    )
