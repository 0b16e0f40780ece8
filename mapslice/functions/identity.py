"""Row fingerprints for comparing features without shuffling their tags and vertices."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a 128-bit hash of the given columns for null-safe equality comparisons.

    Spark's hash skips nulls and flattens arrays, so the input also includes null flags and the lengths of the
    parts and rings of ``geom``.
    """
    ring_sizes = "transform(geom.pieces, piece -> array_append(transform(piece, ring -> size(ring)), -1))"
    hash_args = ", ".join(
        f"geom, {ring_sizes}" if col == "geom" else f"`{col}`, `{col}` IS NULL"
        for col in columns
    )
    return expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )
