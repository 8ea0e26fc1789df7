"""The square grid on which tracts and stops meet.

Every overlay of tracts and catchments is an equi-join on grid cells.  Each tract is cut up
before it is sent anywhere: for a cell, only the boundary near that cell travels, and for a cell
wholly inside the tract none at all.  So a tract's geometry crosses the network once, however many
cells the tract covers, and each row holds one cell's stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapatlas.operators.area_kernel import points_in_polygon
from gapatlas.operators.ring_repair import without_crossings
from gapatlas.session import python_tasks_ready

# Grid cell side in feet, and a non-round origin so cell edges never coincide
# with surveyed, round-numbered boundaries.
CELL_FT = 5280.0
GRID_ORIGIN = (0.318309886, 0.271828183)
RINGS = pa.list_(pa.struct([("shell", pa.bool_()), ("xs", pa.list_(pa.float64())), ("ys", pa.list_(pa.float64()))]))


def cell_index(v: Column, origin: float, size: float) -> Column:
    return F.floor((v - F.lit(origin)) / F.lit(size)).cast("long")


def cells_over(min_x: Column, min_y: Column, max_x: Column, max_y: Column, size: float) -> Column:
    """Array of struct<ix, iy> of every grid cell a box touches."""
    ox, oy = GRID_ORIGIN
    xs = F.sequence(cell_index(min_x, ox, size), cell_index(max_x, ox, size))
    ys = F.sequence(cell_index(min_y, oy, size), cell_index(max_y, oy, size))
    return F.flatten(F.transform(xs, lambda i: F.transform(ys, lambda j: F.struct(i.alias("ix"), j.alias("iy")))))


def cell_box(ix: float, iy: float, size: float, pad: float = 0.0) -> tuple[float, float, float, float]:
    ox, oy = GRID_ORIGIN
    return ox + ix * size - pad, oy + iy * size - pad, ox + (ix + 1) * size + pad, oy + (iy + 1) * size + pad


def ring_table(geometry: Column) -> Column:
    """Geometry as array<struct<shell, xs, ys>>, the layout the area kernel reads."""
    return F.flatten(F.transform(geometry, lambda part: F.transform(part, lambda ring, i: F.struct(
        (i == 0).alias("shell"), F.transform(ring, lambda v: v["x"]).alias("xs"), F.transform(ring, lambda v: v["y"]).alias("ys")))))


def rings_of_batch(batch: pa.RecordBatch, name: str = "rings") -> list:
    """Per row of an Arrow batch, its (xs, ys, is_shell) arrays, or None for NULL; no Python loop per vertex."""
    col = batch.column(name)
    offs, structs, valid = col.offsets.to_numpy(), col.values, col.is_valid().to_numpy(zero_copy_only=False)
    shell = structs.field("shell").to_numpy(zero_copy_only=False)
    xs, ys = structs.field("xs"), structs.field("ys")
    xo, yo, xv, yv = xs.offsets.to_numpy(), ys.offsets.to_numpy(), xs.values.to_numpy(), ys.values.to_numpy()
    return [[(xv[xo[q]:xo[q + 1]], yv[yo[q]:yo[q + 1]], bool(shell[q])) for q in range(offs[r], offs[r + 1])] if valid[r] else None
            for r in range(batch.num_rows)]


def points_of_batch(batch: pa.RecordBatch, name: str = "centres") -> list[np.ndarray]:
    col = batch.column(name)
    offs, points = col.offsets.to_numpy(), col.values
    xy = np.stack([points.field(c).to_numpy(zero_copy_only=False) for c in "xy"], axis=1)
    return [xy[offs[r]:offs[r + 1]] for r in range(batch.num_rows)]


def rings_array(rows: list) -> pa.Array:
    """The inverse of ``rings_of_batch``."""
    rings = [ring for row in rows for ring in row or ()]
    ends = np.cumsum([0, *(len(xs) for xs, _, _ in rings)]).astype(np.int32)
    xs, ys = (pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0), *(r[i] for r in rings)]))) for i in (0, 1))
    structs = pa.StructArray.from_arrays([pa.array([r[2] for r in rings], pa.bool_()), xs, ys], fields=list(RINGS.value_type))
    offsets = np.cumsum([0, *(len(row or ()) for row in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), structs, mask=pa.array([row is None for row in rows]))


def _turned(xs: np.ndarray, ys: np.ndarray, is_shell: bool) -> tuple[np.ndarray, np.ndarray]:
    """An open ring that runs counter-clockwise if it is a shell, clockwise if it is a hole."""
    xs, ys = (c[:-1] if len(c) and xs[0] == xs[-1] and ys[0] == ys[-1] else c for c in (xs, ys))
    return (xs, ys) if (_twice_area(xs, ys) > 0) == is_shell else (xs[::-1], ys[::-1])


def _twice_area(xs: np.ndarray, ys: np.ndarray) -> float:
    if not len(xs):
        return 0.0
    x, y = xs - xs[0], ys - ys[0]
    return float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def _shortened(ring: tuple[np.ndarray, np.ndarray], low: float, high: float, axis: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The ring with stretches beyond ``low`` or ``high`` replaced by straight lines; None if all of it is beyond one.

    A stretch and its line both lie beyond the limit, so between the limits nothing changes.
    """
    for limit, side in ((low, np.less), (high, np.greater)):
        beyond = side(ring[axis], limit)
        if beyond.all():
            return None
        kept = ~(beyond & np.roll(beyond, 1) & np.roll(beyond, -1))
        ring = ring[0][kept], ring[1][kept]
    return ring


def _near(ring: tuple[np.ndarray, np.ndarray], box: tuple[float, float, float, float]) -> bool:
    """Whether an edge's own box touches the given one."""
    (x, y), (nx, ny) = ring, (np.roll(ring[0], -1), np.roll(ring[1], -1))
    return bool(np.any((np.maximum(x, nx) >= box[0]) & (np.minimum(x, nx) <= box[2])
                       & (np.maximum(y, ny) >= box[1]) & (np.minimum(y, ny) <= box[3])))


def pieces_of(rings: list, size: float, pad: float) -> Iterator[tuple[int, int, list | None]]:
    """(ix, iy, rings) for each cell whose box, widened by ``pad``, a polygon reaches.

    Within that box the rings enclose what the polygon does; None stands for all of it. ``shell`` tells
    which way a ring has to run: its stretches outside the box may make it look turned over.
    """
    turned = [_turned(xs, ys, shell) for xs, ys, shell in rings if len(xs) > 2]
    turned = without_crossings(turned) if turned else []
    if not turned:
        return
    (ox, oy), every = GRID_ORIGIN, [np.concatenate([r[i] for r in turned]) for i in (0, 1)]
    first, last = ([int(np.floor((f(every[i]) + s - o) / size)) for i, o in enumerate((ox, oy))]
                   for f, s in ((np.min, -pad), (np.max, pad)))
    for iy in range(first[1], last[1] + 1):
        _, low, _, high = cell_box(0, iy, size, pad)
        row = [r for r in (_shortened(ring, low, high, 1) for ring in turned) if r]
        for ix in range(first[0], last[0] + 1):
            box = cell_box(ix, iy, size, pad)
            found = [r for r in (_shortened(ring, box[0], box[2], 0) for ring in row) if r]
            if any(_near(r, box) for r in found):
                yield ix, iy, [(x, y, _twice_area(x, y) >= 0) for x, y in found]
            elif found:
                edges = np.concatenate([np.stack([x, y, np.roll(x, -1), np.roll(y, -1)], axis=1) for x, y in found])
                middle = np.array([(box[0] + box[2]) / 2]), np.array([(box[1] + box[3]) / 2])
                if points_in_polygon(*middle, edges)[0]:
                    yield ix, iy, None


def tract_pieces(tracts: DataFrame, size: float = CELL_FT, pad: float = 0.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """GEOID, the columns ``keep``, ix, iy and rings for each cell that a tract reaches, made where the tract is read.

    ``rings`` is NULL where the tract fills the whole cell, widened by ``pad``.
    """
    columns = ["GEOID", *keep]
    rows = tracts.where(F.col("geometry").isNotNull()).select(*columns, ring_table(F.col("geometry")).alias("rings"))
    schema = StructType([*rows.schema[:-1]]).add("ix", "long").add("iy", "long").add(rows.schema["rings"])

    def run(batches):
        for batch in batches:
            found = [(r, *piece) for r, rings in enumerate(rings_of_batch(batch)) for piece in pieces_of(rings, size, pad)]
            for start in range(0, len(found), 4096):
                row, ix, iy, rings = zip(*found[start:start + 4096], strict=True)
                taken = batch.select(columns).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(ix, pa.int64()), pa.array(iy, pa.int64()), rings_array(list(rings))],
                                                 [*columns, "ix", "iy", "rings"])

    python_tasks_ready(tracts.sparkSession)
    return rows.mapInArrow(run, schema)


def placed(stops: DataFrame) -> DataFrame:
    return stops.where("x IS NOT NULL AND y IS NOT NULL")


def stops_of_cells(stops: DataFrame, reach: float, columns: tuple[str, ...] = ("x", "y"), size: float = CELL_FT) -> DataFrame:
    """ix, iy and ``centres``, the distinct ``columns`` of all stops within ``reach`` of the cell along both axes."""
    r = F.lit(reach)
    cells = cells_over(F.col("x") - r, F.col("y") - r, F.col("x") + r, F.col("y") + r, size)
    rows = placed(stops).select(*columns).distinct().select(F.struct(*columns).alias("stop"), F.explode(cells).alias("cell"))
    return rows.groupBy("cell.ix", "cell.iy").agg(F.collect_list("stop").alias("centres"))


def geometry_tasks(df: DataFrame) -> int:
    """As many tasks as the cluster's shuffles have.

    Geometry work is heavy for its number of bytes, so Spark must not merge these tasks by size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_cell(df: DataFrame) -> DataFrame:
    """Rows dealt by cell; a join on cells uses the same partitioning, without another exchange."""
    return df.repartition(geometry_tasks(df), "ix", "iy")
