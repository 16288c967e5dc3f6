"""Single-linkage clustering of nearby stations into sites."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    exists,
    greatest,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from airshed.functions.geo import distance_km
from airshed.operators.components import label_connected_components, relabel
from airshed.operators.proximity import (
    CELL_COLUMNS,
    DIAGONAL_KM,
    explode_child_cells,
    with_cell,
    explode_cells_within_radius,
)
from airshed.operators.skew import top_n_per_group, join_skewed_aggregate
from airshed.schemas import POINT_COLUMNS
from airshed.sources.scratch import materialize, stored

_OTHER_CELL_KEY = ("other_row", "other_col")

# Two cells are compared exhaustively once each has at most this many positions.
_MAX_DIRECT_POSITIONS = 32
# Beyond this subdivision depth, double precision cannot distinguish the points in a cell.
_DEEPEST_SPLIT = 40


def station_sites(
    positions: DataFrame,
    link_km: float = 1.0,
    direct_positions: int = _MAX_DIRECT_POSITIONS,
) -> DataFrame:
    """Cluster stations into sites by transitively linking those at most ``link_km`` apart.

    The result is exact. Cells are sized so that all stations in a cell are linked without a
    distance check. Sites are then the connected components of the graph of linked cells.
    """
    size = 0.999 * link_km / DIAGONAL_KM
    positions = materialize(positions)
    labels = _label_cell_components(
        positions.select(*POINT_COLUMNS).distinct(), size, link_km, direct_positions
    )
    station_cells = with_cell(positions, lit(size)).select(
        "uid", _cell_id(*CELL_COLUMNS).alias("site")
    )
    members = materialize(relabel(station_cells, "site", labels))
    sites = members.groupBy("site").agg(
        F.min("uid").alias("site_uid"), count("*").alias("site_size")
    )
    return join_skewed_aggregate(members, sites, ["site"]).select(
        "uid", "site_uid", "site_size"
    )


def _cell_id(row: str, col: str, depth: int = 0) -> Column:
    """Return the ID of the top-level cell containing a cell at subdivision level ``depth``."""
    return shiftright(row, depth) * (1 << 32) + shiftright(col, depth)


def _label_cell_components(
    points: DataFrame, size: float, link_km: float, direct_positions: int
) -> DataFrame:
    """Label connected components of cells, linking cells with points at most ``link_km`` apart.

    A sample of each cell's points is compared first. If two cells remain unconnected and either
    has more than ``direct_positions`` points, both are split into quadrants and the comparison is
    repeated for child pairs that could still be in range.
    """
    cells = with_cell(points, lit(size)).withColumnsRenamed(
        dict(zip(CELL_COLUMNS, _OTHER_CELL_KEY))
    )
    pairs = (
        explode_cells_within_radius(cells, lit(size), lit(link_km))
        .filter(_cell_id(*CELL_COLUMNS) < _cell_id(*_OTHER_CELL_KEY))
        .select(*CELL_COLUMNS, *_OTHER_CELL_KEY)
        .distinct()
    )
    edge_dfs = []
    for depth in range(_DEEPEST_SPLIT + 1):
        edge_cols = {
            "src": _cell_id(*CELL_COLUMNS, depth),
            "dst": _cell_id(*_OTHER_CELL_KEY, depth),
        }
        compared_pairs = _compare_cells(
            pairs, points, size / 2**depth, link_km, direct_positions
        )
        candidate_edges = stored(compared_pairs.withColumns(edge_cols))
        edge_dfs.append(candidate_edges.filter("linked").select(*edge_cols))
        labels = label_connected_components(reduce(DataFrame.union, edge_dfs))
        inconclusive_pairs = candidate_edges.filter("NOT linked AND NOT whole")
        pairs_to_split = relabel(
            relabel(inconclusive_pairs, "src", labels), "dst", labels
        ).filter("src != dst")
        if pairs_to_split.isEmpty():
            return labels
        pairs = _get_child_cell_pairs_in_range(
            pairs_to_split, size / 2 ** (depth + 1), link_km
        )
    raise ValueError(
        f"Some stations are too near {link_km} km apart to tell if they are linked."
    )


def _compare_cells(
    pairs: DataFrame,
    points: DataFrame,
    size: float,
    link_km: float,
    direct_positions: int,
) -> DataFrame:
    """Flag cell pairs ``linked`` by their sampled points; ``whole`` marks exhaustive checks."""
    hash_order = [xxhash64(*POINT_COLUMNS), *POINT_COLUMNS]
    samples = (
        top_n_per_group(
            with_cell(points, lit(size)), CELL_COLUMNS, hash_order, direct_positions + 1
        )
        .groupBy(*CELL_COLUMNS)
        .agg(collect_list(struct(*POINT_COLUMNS)).alias("ours"))
    )

    def has_neighbour_in_other_cell(point: Column) -> Column:
        coords = point["lat"], point["lon"]
        return exists(
            "theirs",
            lambda other: distance_km(*coords, other["lat"], other["lon"]) <= link_km,
        )

    return (
        pairs.join(samples, list(CELL_COLUMNS))
        .join(samples.toDF(*_OTHER_CELL_KEY, "theirs"), list(_OTHER_CELL_KEY))
        .select(
            *CELL_COLUMNS,
            *_OTHER_CELL_KEY,
            exists("ours", has_neighbour_in_other_cell).alias("linked"),
            (greatest(F.size("ours"), F.size("theirs")) <= direct_positions).alias(
                "whole"
            ),
        )
    )


def _get_child_cell_pairs_in_range(
    pairs: DataFrame, size: float, link_km: float
) -> DataFrame:
    """Return pairs of child cells, ``size`` degrees wide, whose nearest edges are in range."""
    pairs = explode_child_cells(pairs, *CELL_COLUMNS, *_OTHER_CELL_KEY)
    lat_gap, lon_gap = (
        greatest(F.abs(F.col(axis) - F.col(other_axis)) - 1, lit(0)) * size
        for axis, other_axis in zip(CELL_COLUMNS, _OTHER_CELL_KEY)
    )
    # Measure at the pair's most poleward latitude so the distance is a lower bound.
    max_abs_lat = (greatest(F.abs("cell_row"), F.abs("other_row")) + 1) * size
    gap_km = distance_km(max_abs_lat, lit(0.0), max_abs_lat + lat_gap, lon_gap)
    return pairs.filter(gap_km <= link_km * (1 + 1e-9)).select(
        *CELL_COLUMNS, *_OTHER_CELL_KEY
    )
