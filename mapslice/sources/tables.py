"""Read the input tables from a Parquet directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mapslice import files, schema
from mapslice.functions.text import dataset_names
from mapslice.operators.elements import Elements
from mapslice.operators.layers import stack_layers

CHANGE_FIELDS = {
    "change_no": "bigint",
    "dataset": "string",
    "seq": "bigint",
    "landed_at": "timestamp",
    "op": "string",
    "element_type": "string",
    **schema.ELEMENT_FIELDS,
}

SCHEMAS = {
    "landed_files": "path string, area string, fetched_at timestamp, content binary",
    "feed_pages": "url string, area string, fetched_at timestamp, html string",
    "map_changes": schema.ddl(CHANGE_FIELDS),
    "mirror_state": "dataset string, last_seq bigint, since_cleanup int",
    "boundaries": (
        f"boundary_id bigint, area_level string, name string, country string, the_geom array<{schema.GEOM_TYPE}>"
    ),
    "tagsets": "tagset string, body string",
    **{
        f"{origin}_{kind}s": schema.ddl(schema.element_fields(kind))
        for origin in ("map", "traced")
        for kind in schema.ELEMENT_TYPES
    },
    **{
        f"layer_{layer}s": schema.ddl(schema.layer_fields(layer))
        for layer in schema.LAYERS
    },
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(
        SCHEMAS[schema.validate_choice(name, SCHEMAS, "table")]
    ).parquet(table_path(data_dir, name))


def read_elements(spark: SparkSession, data_dir: str, origin: str = "map") -> Elements:
    """Read the raw elements of the mirrors (``map``) or of the roughly traced areas (``traced``)."""
    return Elements(
        *(
            read_table(spark, data_dir, f"{origin}_{kind}s")
            for kind in schema.ELEMENT_TYPES
        )
    )


def read_layer(
    spark: SparkSession, data_dir: str, layer: str, datasets=None
) -> DataFrame:
    """Read one feature layer with its own schema, optionally filtered to ``datasets``."""
    df = read_table(
        spark,
        data_dir,
        f"layer_{schema.validate_choice(layer, schema.LAYERS, 'layer')}s",
    )
    return (
        df
        if datasets is None
        else df.where(col("dataset").isin(dataset_names(datasets)))
    )


def read_features(
    spark: SparkSession, data_dir: str, layers=schema.LAYERS
) -> DataFrame:
    """Read feature layers and union them into one DataFrame; see :func:`mapslice.operators.layers.stack_layers`."""
    return stack_layers({layer: read_layer(spark, data_dir, layer) for layer in layers})


def discover_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three layers with schemas inferred from their files, so that added tag columns are included."""
    return {
        layer: spark.read.parquet(table_path(data_dir, f"layer_{layer}s"))
        for layer in schema.LAYERS
    }
