"""Compute connected components over bounded chunks of the graph edges in one partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_LINKS = 2_000_000


def local_leaders(
    batches: Iterator[pa.RecordBatch], max_links: int = MAX_LINKS
) -> Iterator[pa.RecordBatch]:
    """Yield each vertex with its ``leader``, the lowest-ranked vertex in its component within the current chunk.

    Input rows are ``(scope, a, b, rank_a, rank_b)`` edges.
    """
    buffered, n_links = [], 0
    for batch in batches:
        buffered.append(batch)
        n_links += len(batch)
        if n_links >= max_links:
            yield from _find_roots(pa.Table.from_batches(buffered)).to_batches()
            buffered, n_links = [], 0
    if buffered:
        yield from _find_roots(pa.Table.from_batches(buffered)).to_batches()


def _find_roots(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        links.select(["scope", end, f"rank_{end}"]).rename_columns(
            ["scope", "id", "rank"]
        )
        for end in "ab"
    )
    scope = endpoints["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    keys = np.array([endpoints["id"].to_numpy(), endpoints["rank"].to_numpy(), scope])
    order = np.lexsort(keys)
    is_new = np.concatenate([[True], np.diff(keys[:, order]).any(axis=0)])
    vertex_indices = np.empty(len(order), np.int64)
    vertex_indices[order] = np.cumsum(is_new) - 1

    parent, (a, b) = np.arange(is_new.sum()), vertex_indices.reshape(2, -1)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    vertices = endpoints.take(order[is_new])
    return vertices.drop_columns("rank").append_column(
        "leader", vertices["id"].take(parent)
    )
