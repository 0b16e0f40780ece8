"""Decode landed snapshots and diffs into rows. An unreadable file is excluded entirely and does not fail the job.

Snapshots are split into byte ranges that are distributed across tasks, so one large file is read in parallel. Gzip
is not splittable, so each diff is read by a single task. Alongside elements, decoding emits *receipts*: status rows
with a null ``element_type`` that hold either the decoded ``n_elements`` or the ``error``.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from mapslice import files, schema
from mapslice.runtime import (
    arrow_schema,
    locate,
    stage_keys,
    stage_with_metrics,
    task_count,
)
from mapslice.sources import osc, pbf
from mapslice.sources.landing import quarantine_file

log = logging.getLogger(__name__)

_SOURCE_FIELDS = {
    "path": "string",
    "area": "string",
    "dataset": "string",
    "seq": "bigint",
}
DECODED_SCHEMA = schema.ddl(
    {
        **_SOURCE_FIELDS,
        "change_no": "bigint",
        "op": "string",
        "element_type": "string",
        **schema.ELEMENT_FIELDS,
        "n_elements": "bigint",
        "error": "string",
        "file_version": "bigint",
    }
)

SPLIT_SETTING = "spark.mapslice.snapshotSplitBytes"

_SMALLEST_SPLIT = 1 << 20
_LARGEST_SPLIT = 128 << 20
_MAX_BUFFER_BYTES = 128 << 20
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class DecodeResult:
    """Elements from the readable files (``rows``) and each file's ``n_elements`` or ``error`` (``receipts``)."""

    rows: DataFrame
    receipts: DataFrame


def read_snapshots(landing: DataFrame) -> DecodeResult:
    """Decode snapshots into nodes, ways and relations with their version metadata."""
    return decode(landing.where("file_kind = 'snapshot'"))


def read_diffs(landing: DataFrame) -> DecodeResult:
    """Decode diffs into change records with ``seq``, ``op`` and ``change_no``, the position within the file."""
    return decode(landing.where("file_kind = 'diff'"))


def decode(landing: DataFrame) -> DecodeResult:
    """Decode all snapshots and diffs once, into a staged table. Every unreadable file is logged."""
    return _build_decode_result(decode_splits(_plan_file_splits(landing)))


def check_files(landing: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Add ``readable``, ``n_elements`` and ``error`` to the listing. Copy unreadable files to ``quarantine`` if set."""
    receipts = _build_decode_result(
        decode_splits(_plan_file_splits(landing), quarantine, receipts_only=True)
    ).receipts
    file_statuses = receipts.selectExpr(
        "path", "error IS NULL AS readable", "n_elements", "error"
    )
    return landing.join(file_statuses, "path", "left")


def decode_splits(
    splits: DataFrame, quarantine: str | None = None, receipts_only: bool = False
) -> DataFrame:
    """Decode each split (a diff file or snapshot byte range) into elements and receipts. Supports streaming input."""
    output_schema = arrow_schema(DECODED_SCHEMA)
    quarantine = quarantine and locate(splits.sparkSession, quarantine)
    decode_files = partial(_decode, output_schema, quarantine, receipts_only)
    return splits.mapInArrow(
        lambda batches: _coalesce_batches(decode_files(batches)), DECODED_SCHEMA
    )


def _plan_file_splits(landing: DataFrame) -> DataFrame:
    spark = landing.sparkSession
    total_bytes = landing.agg(F.sum("n_bytes")).first()[0] or 0
    target_bytes = total_bytes // (4 * spark.sparkContext.defaultParallelism)
    split_bytes = int(
        spark.conf.get(SPLIT_SETTING, None)
        or min(max(target_bytes, _SMALLEST_SPLIT), _LARGEST_SPLIT)
    )
    return (
        landing.where("file_kind != 'other'")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(file_kind = 'snapshot', n_bytes, 0), {split_bytes})) AS start",
        )
        .selectExpr(
            *_SOURCE_FIELDS,
            "file_kind",
            "location",
            "start",
            f"start + {split_bytes} AS end",
        )
        .repartition(task_count(spark, total_bytes / split_bytes))
    )


def _build_decode_result(decoded: DataFrame) -> DecodeResult:
    decoded = decoded.drop("file_version")
    staged, metrics = stage_with_metrics(
        decoded, "decoded", "element_type", n_errors=count("error")
    )
    elements = staged.where("element_type IS NOT NULL").drop("n_elements", "error")
    receipts = (
        staged.where("element_type IS NULL")
        .groupBy(*_SOURCE_FIELDS)
        .agg(
            expr("if(count(error) = 0, sum(n_elements), NULL) AS n_elements"),
            F.min("error").alias("error"),
        )
    )
    if not metrics["n_errors"]:
        return DecodeResult(elements, receipts)
    errors = stage_keys(
        receipts.where("error IS NOT NULL").select("path", "error"), "errors"
    )
    for path, error in errors.toLocalIterator(prefetchPartitions=True):
        log.warning("%s is unreadable and must be fetched again: %s", path, error)
    return DecodeResult(elements.join(errors, "path", "left_anti"), receipts)


def _decode(
    output_schema: pa.Schema,
    quarantine: str | None,
    receipts_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        receipts = []
        for split in batch.to_pylist():
            n_elements, error = 0, None
            try:
                for elements in (
                    _read_validated_diff
                    if split["file_kind"] == "diff"
                    else _element_batches
                )(output_schema, split):
                    n_elements += len(elements)
                    if not receipts_only:
                        yield elements
            except (*pbf.DECODE_ERRORS, *osc.ERRORS) as exc:
                n_elements, error = None, f"{type(exc).__name__}: {exc}"
            if error and quarantine:
                quarantine_file(split["location"], split["path"], error, quarantine)
            receipts.append({**split, "n_elements": n_elements, "error": error})
        yield pa.RecordBatch.from_pylist(receipts, output_schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches in order, since Spark's per-batch overhead dominates for small files."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _read_validated_diff(
    output_schema: pa.Schema, split: dict
) -> Iterable[pa.RecordBatch]:
    """Return a diff's batches only after the whole file has decoded. A diff too large to buffer is decoded twice."""
    buffered, n_bytes = [], 0
    for batch in _element_batches(output_schema, split):
        n_bytes += batch.get_total_buffer_size()
        if n_bytes <= _MAX_BUFFER_BYTES:
            buffered.append(batch)
    return (
        buffered
        if n_bytes <= _MAX_BUFFER_BYTES
        else _element_batches(output_schema, split)
    )


def _element_batches(output_schema: pa.Schema, split: dict) -> Iterator[pa.RecordBatch]:
    source_metadata = {name: split[name] for name in _SOURCE_FIELDS}
    is_diff = split["file_kind"] == "diff"
    with files.open_file(split["location"]) as stream:
        for columns in (
            osc.decode_diff(stream)
            if is_diff
            else pbf.decode_range(stream, split["start"], split["end"])
        ):
            values, n_rows = source_metadata | columns, len(columns["id"])
            yield pa.record_batch(
                [
                    _to_arrow_array(values.get(field.name), field.type, n_rows)
                    for field in output_schema
                ],
                output_schema,
            )


def _to_arrow_array(value, data_type: pa.DataType, n_rows: int) -> pa.Array:
    if value is None:
        return pa.nulls(n_rows, data_type)
    if isinstance(value, str | int):
        return pa.repeat(pa.scalar(value, data_type), n_rows)
    return (
        value.cast(data_type)
        if isinstance(value, pa.Array)
        else pa.array(value, data_type)
    )
