"""Profile tag values to find those frequent enough to justify a tagset rule."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from mapslice.operators import profile
from mapslice.operators.layers import filter_by_datasets, stack_layers
from mapslice.runtime import collect_bounded, stage
from mapslice.sinks.sheets import write_profile_sheets

log = logging.getLogger(__name__)


def profile_tags(
    layers: Mapping[str, DataFrame],
    out_dir: str,
    datasets=None,
    threshold: int = 1,
    scope: str = "dataset",
) -> DataFrame:
    """Write ``<layer>_tags_<threshold>.csv`` with one column of frequent values per tag, and return the cells.

    Tags are derived from the columns present in each layer. A value is frequent if it occurs in at least ``threshold``
    rows in one of the ``datasets`` (a comma-separated list), or across all of them when ``scope='total'``.
    """
    headers = profile.profile_headers(layers)
    frequent_values = profile.frequent_tag_values(
        filter_by_datasets(stack_layers(layers), datasets), threshold, scope
    )
    cells = stage(profile.build_sheet_cells(frequent_values, headers), "cells")
    for sheet in collect_bounded(
        write_profile_sheets(cells, headers, out_dir, threshold), "sheets"
    ):
        log.info(
            "%s: %d values occur at least %d times",
            sheet.path,
            sheet.n_values,
            threshold,
        )
    return cells
