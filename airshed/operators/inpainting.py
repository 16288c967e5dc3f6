"""Impute missing values in each hourly PM2.5 grid using harmonic interpolation."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    zeroifnull,
)

from airshed.functions.clock import hour_start
from airshed.operators.lattice import (
    EAST_STRIDE,
    TIME_STRIDE,
    NORTH_STRIDE,
    encode_cell,
    cell_point,
    cell_step,
    find_cells,
    label_cells,
    filter_on_grid,
)
from airshed.operators.readings import get_hourly_pm25
from airshed.sources.scratch import materialize

_NEIGHBOUR_OFFSETS = (-NORTH_STRIDE, -EAST_STRIDE, EAST_STRIDE, NORTH_STRIDE)
# A hole has converged when no cell's absolute residual exceeds this value.
_TOLERANCE = 1e-12

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def inpaint_holes(readings: DataFrame) -> DataFrame:
    """Impute each grid point's missing hourly values as the mean of its four neighbours.

    Covers every grid point present in the lake. Neighbours may also be missing, so each hole (a
    connected region of missing cells) is solved as a separate linear system. A task holds at most
    one batch of small holes or a single large one. Holes with no observed neighbour are not filled.
    """
    readings = filter_on_grid(readings)
    observed_df = materialize(
        get_hourly_pm25(readings).select(
            encode_cell("epoch_hour").alias("cell"), "pm2_5"
        )
    )
    # The set of observed hours is bounded by the date range, so it is safe to collect.
    hours = observed_df.agg(collect_set(cell_step("cell"))).scalar()
    # Pin the partition count: AQE would coalesce the few points before they are exploded by hour.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points_df = (
        readings.select(encode_cell(lit(0)).alias("point"))
        .distinct()
        .repartition(num_partitions)
    )
    missing_df = (
        points_df.withColumn("hour", explode(hours))
        .select((col("hour") * TIME_STRIDE + col("point")).alias("cell"))
        .join(observed_df, "cell", "left_anti")
    )
    boundary_stats_df = (
        missing_df.withColumn(
            "side",
            explode(array(*(col("cell") + offset for offset in _NEIGHBOUR_OFFSETS))),
        )
        .join(observed_df.toDF("side", "pm2_5"), "side", "left")
        .groupBy("cell")
        .agg(
            count("pm2_5").alias("rim_sides"),
            zeroifnull(F.sum("pm2_5")).alias("rim_sum"),
        )
    )
    return (
        label_cells(boundary_stats_df, (EAST_STRIDE, NORTH_STRIDE))
        .repartition("label")
        .sortWithinPartitions("label")
        .mapInArrow(_fill_holes, "cell BIGINT, pm2_5 DOUBLE")
        .select(
            hour_start(cell_step("cell")).alias("hour_start"),
            *cell_point("cell"),
            "pm2_5",
        )
    )


def _fill_holes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve holes sorted by label, buffering each batch's last hole as it may continue in the next."""
    buffer = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        last_hole_start = int(np.searchsorted(labels, labels[-1]))
        if last_hole_start:
            yield from _solve_conjugate_gradient(
                pa.Table.from_batches([*buffer, batch[:last_hole_start]])
            )
            buffer = []
        buffer.append(batch[last_hole_start:])
    if buffer:
        yield from _solve_conjugate_gradient(pa.Table.from_batches(buffer))


def _solve_conjugate_gradient(holes: pa.Table) -> Iterator[pa.RecordBatch]:
    """Solve holes by conjugate gradient with a Jacobi preconditioner (each cell's neighbour count).

    Holes are iterated together, each with its own step size, and are emitted as they converge.
    """
    holes = holes.sort_by("cell")
    cells, labels, boundary_counts, residual = (
        holes[name].to_numpy() for name in ("cell", "label", "rim_sides", "rim_sum")
    )
    _, hole_ids = np.unique(labels, return_inverse=True)
    solution, direction, rho = (
        np.zeros(len(cells)),
        np.zeros(len(cells)),
        np.ones(len(cells)),
    )
    is_active = np.bincount(hole_ids, boundary_counts)[hole_ids] > 0

    def sum_by_hole(values: np.ndarray) -> np.ndarray:
        return np.bincount(hole_ids, values)[hole_ids]

    while is_active.any():
        cells, hole_ids, boundary_counts, residual, solution, direction, rho = (
            arr[is_active]
            for arr in (
                cells,
                hole_ids,
                boundary_counts,
                residual,
                solution,
                direction,
                rho,
            )
        )
        neighbour_indices = find_cells(
            cells, cells[:, None] + np.array(_NEIGHBOUR_OFFSETS)
        )
        degree = boundary_counts + (neighbour_indices >= 0).sum(axis=1)
        while (is_active := sum_by_hole(np.abs(residual) > _TOLERANCE) > 0).all():
            rho, previous_rho = sum_by_hole(residual**2 / degree), rho
            direction = residual / degree + rho / previous_rho * direction
            laplacian_product = degree * direction - np.append(direction, 0)[
                neighbour_indices
            ].sum(axis=1)
            step_size = rho / sum_by_hole(direction * laplacian_product)
            solution, residual = (
                solution + step_size * direction,
                residual - step_size * laplacian_product,
            )
        yield pa.record_batch(
            {"cell": cells[~is_active], "pm2_5": solution[~is_active]}
        )
