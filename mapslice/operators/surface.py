"""Estimate whether a road is paved, since most roads have no ``surface`` tag."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    every,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from mapslice.functions import geometry
from mapslice.functions.text import folded
from mapslice.operators.themes import road_class
from mapslice.runtime import stage_with_metrics

PAVED = ("paved", "asphalt", "concrete", "paving_stones", "cobblestone", "metal")
UNPAVED = ("unpaved", "ground", "dirt", "gravel", "sand", "compacted", "grass")
HOLD_OUT_EVERY = 5

_CATEGORICAL_TAGS = ("highway", "tracktype", "oneway", "access", "service")
_PRESENCE_TAGS = ("name", "ref", "bridge", "tunnel", "toll", "junction", "width")
_NUM_HASH_FEATURES = 1024
# Ridge penalty as an equivalent number of roads, so regularisation weakens as the training set grows.
_RIDGE_ROADS = 100


def predict_surface(lines: DataFrame) -> DataFrame:
    """Return ``known_paved``, ``held_out`` and the predicted probability ``p_paved`` for each road ID.

    The prediction is the paved rate of the road's class, corrected by a ridge regression on its other tags and its
    length. Both are fitted only on labelled roads outside the holdout set.
    """
    roads, metrics = stage_with_metrics(
        _aggregate_roads(lines), "roads", n_labelled=count("label"), share=avg("label")
    )
    paved_rate = metrics["share"]
    output_cols = ["osm_id", "known_paved", "held_out"]
    if paved_rate in (None, 0.0, 1.0):
        return roads.select(
            *output_cols,
            lit(0.5 if paved_rate is None else paved_rate).alias("p_paved"),
        )
    roads = _with_residual_correction(
        _with_class_prior(roads, paved_rate), metrics["n_labelled"]
    )
    estimate = col("class_share") + col("correction")
    return roads.select(
        *output_cols, least(greatest(estimate, lit(0.0)), lit(1.0)).alias("p_paved")
    )


def held_out_error(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the mean squared error and row count for the labelled roads in the holdout set."""
    squared_error = F.pow(col("p_paved") - col("known_paved").cast("double"), 2)
    return tuple(
        predictions.where("held_out")
        .agg(avg(squared_error), count(squared_error))
        .first()
    )


def _aggregate_roads(lines: DataFrame) -> DataFrame:
    surface = folded("surface")
    known_paved = when(every(surface.isin(*PAVED)), True).when(
        every(surface.isin(*UNPAVED)), False
    )
    tag_tokens = array(
        *(concat(lit(f"{name}="), F.min(folded(name))) for name in _CATEGORICAL_TAGS),
        *(when(count(name) > 0, name) for name in _PRESENCE_TAGS),
    )
    return (
        lines.where("highway IS NOT NULL AND osm_id IS NOT NULL")
        .groupBy("osm_id")
        .agg(
            known_paved.alias("known_paved"),
            F.min(road_class()).alias("road_class"),
            array_compact(tag_tokens).alias("traits"),
            log1p(F.max(geometry.planar_length()) * 1000).alias("log_length"),
        )
        .withColumn("held_out", col("osm_id") % HOLD_OUT_EVERY == 0)
        .withColumn("label", expr("if(held_out, NULL, double(known_paved))"))
    )


def _with_class_prior(roads: DataFrame, overall_rate: float) -> DataFrame:
    """Add each class's paved rate, shrunk towards the overall rate.

    Shrinkage is stronger for rare classes and when between-class variance is low (Bühlmann, 1967).
    """
    class_stats, variance = stage_with_metrics(
        roads.where("label IS NOT NULL")
        .groupBy("road_class")
        .agg(count("*").alias("n"), avg("label").alias("p")),
        "classes",
        within=expr("sum(n * p * (1 - p))"),
        between=F.sum(col("n") * (col("p") - overall_rate) ** 2),
    )
    credibility = (
        col("n")
        * variance["between"]
        / (col("n") * variance["between"] + variance["within"])
    )
    priors = class_stats.select(
        "road_class",
        (overall_rate + credibility * (col("p") - overall_rate)).alias("class_share"),
    )
    return roads.join(priors, "road_class", "left").fillna(
        {"class_share": overall_rate}
    )


def _with_residual_correction(roads: DataFrame, n_labelled: int) -> DataFrame:
    """Add a correction fitted to the class prior residuals. Feature hashing supports any number of tag values."""
    hashed = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="traits", outputCol="flags"
    ).transform(roads)
    examples = VectorAssembler(
        inputCols=["flags", "log_length"], outputCol="features"
    ).transform(hashed)
    training = examples.where("label IS NOT NULL").selectExpr(
        "label - class_share AS label", "features"
    )
    ridge = LinearRegression(
        predictionCol="correction", regParam=_RIDGE_ROADS / n_labelled, solver="normal"
    )
    return ridge.fit(training).transform(examples)
