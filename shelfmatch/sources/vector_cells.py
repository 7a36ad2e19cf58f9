"""Persist a vector snapshot's cells as tables, so that repeated queries scan only part of the catalog."""

from pyspark.sql import DataFrame

from shelfmatch.operators.search.cells import CELL_ROWS_SETTING, DEFAULT_CELL_ROWS
from shelfmatch.operators.search.skipping import (
    Step,
    StoredCells,
    assign_cells,
    cell_extents,
)
from shelfmatch.sources import files
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.vector_lines import vector_snapshot

# Below this many cells, a full scan is faster than cell pruning.
MIN_CELLS = 32

_ROW_GROUP_BYTES = 1 << 20


def load_or_build_cells(
    outputs: Outputs, name: str, vectors: DataFrame, normalize: Step | None = None
) -> StoredCells | None:
    """Return the cells for ``vectors``, the ``name`` variant of the current snapshot, or None for a small catalog.

    Cells are written once per snapshot. Pass ``normalize`` if the vectors will be compared by cosine similarity.
    """
    snapshot = vector_snapshot(outputs)
    schema = "cell bigint, item_id bigint, names array<string>, vals array<double>"
    members = outputs.table(
        f"{name}_cells",
        schema=schema,
        **files.point_lookup_options("cell", _ROW_GROUP_BYTES),
    )
    extents = outputs.table(
        f"{name}_extents", schema="cell bigint, feature string, low double, high double"
    )
    if not members.holds(snapshot.version()):
        rows_per_cell = int(
            outputs.spark.conf.get(CELL_ROWS_SETTING, str(DEFAULT_CELL_ROWS))
        )
        if snapshot.read().count() < MIN_CELLS * rows_per_cell:
            return None
        assigned_df = assign_cells(vectors, normalize).repartition("cell")
        members.replace(
            assigned_df.sortWithinPartitions("cell", "item_id"), snapshot.version()
        )
    if not extents.holds(members.version()):
        extents.replace(cell_extents(members.read(), normalize), members.version())
    return StoredCells(
        members.read(), extents.read(), unit_length=normalize is not None
    )
