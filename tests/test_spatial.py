"""Connected components, neighbourhoods and distance searches, checked against brute-force results."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from airshed.functions.clock import epoch_hour, hour_start
from airshed.operators import (
    components,
    inpainting,
    lattice,
    proximity,
    sites,
    storms,
    surfaces,
)
from airshed.operators.sites import station_sites
from airshed.plans import spatial
from airshed.plans.sql import prepend_shared_ctes
from airshed.schemas import STORM_FIX_SCHEMA
from airshed.session import configured
from airshed.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    find_connected_components,
    great_circle_km,
    lake_rows,
    make_log_df,
    make_log_row,
    make_reading,
    records,
    run_duckdb_sql,
    table,
    values,
)

NEIGHBOR_OFFSETS = ((0.25, 0), (-0.25, 0), (0, 0.25), (0, -0.25))
# Grid lines on both sides of the equator and the prime meridian, where four tiles meet.
GRID_LINES = [line / 4 for line in range(-4, 4)]


def beside(cell):
    hour, lat, lon = cell
    return [(hour, lat + dlat, lon + dlon) for dlat, dlon in NEIGHBOR_OFFSETS]


def make_readings_df(spark, cells):
    rows = (
        make_reading(0, pm2_5, dt=int(c[0].timestamp()), lat=c[1], lon=c[2])
        for c, pm2_5 in cells.items()
    )
    return lake_rows(spark, rows)


def load_sample_cells(sample_dir):
    sql = """
        SELECT hour_start, lat, lon, pm2_5 FROM last_of_hour WHERE lat % 0.25 = 0 AND lon % 0.25 = 0
    """
    rows = zip(
        *run_duckdb_sql(sample_dir, prepend_shared_ctes(sql)).to_pydict().values()
    )
    return {
        tuple(cell): pm2_5 if pm2_5 is not None and 0 <= pm2_5 <= 1000 else None
        for *cell, pm2_5 in rows
    }


@pytest.mark.parametrize("batch_edges", ["10000", "1"])
def test_connected_components_of_chain_star_and_random_edges(spark, batch_edges):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(200)
    ]
    edges_df = table(
        spark, "src BIGINT, dst BIGINT", ({"src": a, "dst": b} for a, b in edges * 2)
    )
    nodes_by_label = {}
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges}
    ):
        labels = values(components.label_connected_components(edges_df))
    for node, label in labels:
        nodes_by_label.setdefault(label, []).append(node)

    def get_neighbours(node):
        return [sum(edge) - node for edge in edges if node in edge]

    expected = find_connected_components(
        {node for edge in edges for node in edge}, get_neighbours
    )
    assert sorted(nodes_by_label.values()) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def expected_plumes(cells):
    def get_neighbours(cell):
        return beside(cell) + [
            (cell[0] + timedelta(hours=step), *cell[1:]) for step in (-1, 1)
        ]

    polluted_cells = [cell for cell, value in cells.items() if (value or 0) >= 55.5]
    return [
        (
            *min(plume),
            max(plume)[0],
            len(plume),
            len({cell[1:] for cell in plume}),
            max(map(cells.get, plume)),
        )
        for plume in find_connected_components(polluted_cells, get_neighbours)
    ]


def test_plumes_across_tiles(spark):
    rng = random.Random(2)
    cell_keys = product(map(at, range(140)), GRID_LINES, GRID_LINES)
    cells = {
        cell: rng.choice([55.5, 90.0, 55.49, 3.0, 9.0, 7.0, None]) for cell in cell_keys
    }
    result_df = lattice.pollution_plumes(
        make_readings_df(spark, cells | {(at(), 0.1, 0.0): 99.0})
    )
    assert_same_rows(values(result_df), expected_plumes(cells))


def test_plumes_on_sample_data(spark, sample_dir):
    result_df = spatial.pollution_plumes(spark, sample_dir)
    assert_same_rows(values(result_df), expected_plumes(load_sample_cells(sample_dir)))


def test_regions_connect_diagonally_across_tiles_but_not_across_days(spark):
    rng = random.Random(3)
    hotspots = [
        cell
        for cell in product(range(30), GRID_LINES, GRID_LINES)
        if rng.random() < 0.35
    ]
    cells = {
        (at(24 * day + hour), *point): 60.0
        for day, *point in hotspots
        for hour in (0, 5, 23)
    }

    def get_neighbours(cell):
        return [
            (cell[0], cell[1] + a / 4, cell[2] + b / 4)
            for a in (-1, 0, 1)
            for b in (-1, 0, 1)
        ]

    expected = [
        (at(24 * day).date(), lat, lon, *min(region)[1:], len(region))
        for region in find_connected_components(hotspots, get_neighbours)
        for day, lat, lon in region
    ]
    assert_same_rows(
        values(lattice.hotspot_regions(make_readings_df(spark, cells))), expected
    )


def test_outlier_requires_three_neighbours_and_ratio_above_threshold(spark):
    neighbours = {
        (0.25, 0.25): 10.0,
        (-0.25, 0.0): 10.0,
        (0.0, -0.25): 12.0,
        (0.25, -0.25): 13.0,
    }
    cells = {}
    for hour, (centre_value, neighbour_count) in enumerate(
        [(40.01, 4), (40.0, 4), (2.49, 3), (99.0, 2)]
    ):
        cells |= {
            (at(hour), *point): neighbours[point]
            for point in list(neighbours)[:neighbour_count]
        }
        cells[at(hour), 0.0, 0.0] = centre_value
    assert values(lattice.spatial_outliers(make_readings_df(spark, cells))) == [
        (0.0, 0.0, at(0), 40.01, 4, 10.0, "high"),
        (0.0, 0.0, at(2), 2.49, 3, 10.0, "low"),
    ]


def expected_filled_cells(cells):
    points = {cell[1:] for cell in cells}
    all_cells = {
        (hour, *point) for hour in {cell[0] for cell in cells} for point in points
    }
    filled = []
    for component in find_connected_components(
        [cell for cell in all_cells if cells.get(cell) is None], beside
    ):
        matrix, rhs = np.zeros((len(component), len(component))), np.zeros(
            len(component)
        )
        for row, missing_cell in enumerate(component):
            for neighbour in all_cells.intersection(beside(missing_cell)):
                matrix[row, row] += 1
                if neighbour in component:
                    matrix[row, component.index(neighbour)] -= 1
                else:
                    rhs[row] += cells[neighbour]
        if matrix.sum() > 0:
            filled += [
                (*c, float(value))
                for c, value in zip(component, np.linalg.solve(matrix, rhs))
            ]
    return filled


def test_inpainting_fills_large_holes_and_skips_isolated_components(spark):
    rng = random.Random(4)
    cells = {(at(0), 5.0, 5.0): 1.0, (at(1), 5.0, 5.25): None}
    for hour, known_fraction in enumerate((0.9, 0.5, 0.05, 1.0, 0.0)):
        for point in product(GRID_LINES, GRID_LINES):
            is_known = rng.random() < known_fraction
            cells[at(hour), *point] = (
                rng.choice([0.0, rng.uniform(0, 1000)]) if is_known else None
            )
    cells[at(9), 0.0, 0.0] = 0.0
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = values(inpainting.inpaint_holes(make_readings_df(spark, cells)))
    assert_same_rows(actual, expected_filled_cells(cells))


def test_inpainting_on_sample_data(spark, sample_dir):
    result_df = spatial.grid_hole_inpainting(spark, sample_dir)
    assert_same_rows(
        values(result_df), expected_filled_cells(load_sample_cells(sample_dir))
    )


def make_scattered_stations():
    """Return positions by station uid, covering sparse, dense, co-located and high-latitude clusters."""
    rng = random.Random(5)

    def make_cluster(lat, lon, stddev_degrees, count):
        return [
            (rng.gauss(lat, stddev_degrees), rng.gauss(lon, stddev_degrees))
            for _ in range(count)
        ]

    positions = (
        make_cluster(0, 0, 0.5, 120)
        + make_cluster(0, 0, 0.03, 150)
        + make_cluster(0.1, 0.1, 2e-5, 40)
    )
    positions += [(0.2, -0.2)] * 30 + make_cluster(70, -100, 0.05, 80) + [(40.0, 40.0)]
    return {
        str(uid): position
        for uid, position in zip(rng.sample(range(2000), len(positions)), positions)
    }


def make_positions_df(spark, stations):
    rows = (
        {"uid": uid, "lat": lat, "lon": lon} for uid, (lat, lon) in stations.items()
    )
    return table(spark, "uid STRING, lat DOUBLE, lon DOUBLE", rows)


@pytest.mark.parametrize("probes", [64, 20])
def test_nearest_stations_match_brute_force(spark, monkeypatch, probes):
    monkeypatch.setattr(proximity, "_PROBES", probes)
    stations, expected = make_scattered_stations(), []
    for uid, origin in stations.items():
        distances = [
            (round(great_circle_km(origin, pos) * 1000), other_uid)
            for other_uid, pos in stations.items()
        ]
        nearest = sorted(
            pair for pair in distances if pair[0] <= 25_000 and pair[1] != uid
        )[:3]
        expected += [
            (uid, rank, other_uid, metres)
            for rank, (metres, other_uid) in enumerate(nearest, 1)
        ]
    assert values(
        proximity.nearest_stations(make_positions_df(spark, stations))
    ) == sorted(expected)


def test_colocated_stations_avoid_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(6)
    row_counts = []
    original_stored = proximity.stored
    stations = {
        f"{uid:04}": (rng.uniform(0, 3e-6), rng.uniform(0, 3e-6)) for uid in range(2000)
    }

    def store_and_count(df):
        row_counts.append((df := original_stored(df)).count())
        return df

    monkeypatch.setattr(proximity, "stored", store_and_count)
    result_df = proximity.nearest_stations(make_positions_df(spark, stations)).filter(
        "uid = '1234'"
    )
    assert values(result_df, "neighbour_uid", "distance_m") == [
        ("0000", 0),
        ("0001", 0),
        ("0002", 0),
    ]
    assert sum(row_counts) < 100 * len(stations)


@pytest.mark.parametrize("direct_positions", [32, 1])
def test_sites_match_brute_force(spark, direct_positions):
    stations = make_scattered_stations()
    # Two pairs of dense lines of stations: one just out of range, one linked by a single station.
    for name, lat in (("a", 10.0), ("b", 10.0091), ("c", 11.0), ("d", 11.0091)):
        stations |= {f"{name}{step}": (lat, step / 20_000) for step in range(60)}
    stations["bridge"] = (11.00015, 0.001)

    def get_neighbours(uid):
        return [
            other_uid
            for other_uid, pos in stations.items()
            if great_circle_km(stations[uid], pos) <= 1
        ]

    expected_sites = find_connected_components(stations, get_neighbours)
    result_df = station_sites(make_positions_df(spark, stations), 1.0, direct_positions)
    assert values(result_df) == sorted(
        (uid, min(site), len(site)) for site in expected_sites for uid in site
    )


def test_searches_raise_when_max_split_depth_is_exceeded(spark, monkeypatch):
    stations = {
        f"{lat}/{step}": (lat, step / 20_000)
        for lat in (10.0, 10.0091)
        for step in range(9)
    }
    for module, search in (
        (sites, station_sites),
        (proximity, proximity.nearest_stations),
    ):
        monkeypatch.setattr(module, "_DEEPEST_SPLIT", 0)
        with pytest.raises(ValueError, match="to tell"):
            search(make_positions_df(spark, stations), 1, 1)


def test_interpolation_spans_more_longitude_at_high_latitudes(spark):
    stations = {(70.01, -20.1): 10, (70.0, -20.0): 100}
    rows = [
        make_log_row(str(aqi), 0.5, str(aqi), lat=lat, lon=lon)
        for (lat, lon), aqi in stations.items()
    ]
    expected = []
    for point in product(
        (70 + line for line in GRID_LINES), (line / 4 - 20 for line in range(-8, 9))
    ):
        distances = {
            aqi: great_circle_km(point, position) for position, aqi in stations.items()
        }
        weights = {aqi: max(km, 1) ** -2 for aqi, km in distances.items() if km <= 25}
        if weights:
            mean = sum(aqi * weight for aqi, weight in weights.items()) / sum(
                weights.values()
            )
            expected.append((at(0), *point, len(weights), mean))
    result_df = surfaces.interpolate_stations(
        make_log_df(spark, [*rows, make_log_row("10", 0.25, "999")])
    )
    assert_same_rows(values(result_df), expected)


def test_grid_match_looks_back_three_hours_across_midnight(spark):
    cell = {"lat": 21.0, "lon": 105.0}
    grid = [
        make_reading(-3, 12.0, **cell),
        make_reading(-2, 6.0, **cell),
        make_reading(-1, None, **cell),
    ]
    rows = [
        make_log_row("edge", 1, "30"),
        make_log_row("just late", measured_at=at(1, seconds=0.5)),
        make_log_row("same second", -3, "30"),
        make_log_row("too early", measured_at=at(-3, seconds=-0.5)),
    ]
    result_df = surfaces.compare_with_grid(
        make_log_df(spark, rows), lake_rows(spark, grid)
    )
    assert values(result_df, "uid", "matched", "mean_grid_aqi", "mean_abs_diff") == [
        ("edge", 1, 25, 5),
        ("just late", 0, None, None),
        ("same second", 1, 50, 20),
        ("too early", 0, None, None),
    ]


def test_calibration_recovers_linear_fit_and_skips_constant_stations(spark):
    grid = [make_reading(hour, 3.0 + 2 * hour, lat=21.0) for hour in range(24)]
    rows = [make_log_row("line", hour, str(hour)) for hour in range(24)] * 2
    rows += [make_log_row("flat", hour, "0.1") for hour in range(24)]
    rows += [make_log_row("short", hour, str(hour)) for hour in range(1, 30)]
    result_df = surfaces.fit_station_calibration(
        make_log_df(spark, rows), lake_rows(spark, grid)
    )
    assert_same_rows(values(result_df), [("line", 24, 2.0, 3.0, 1.0)])


def test_fusion_reduces_error_at_grid_point_without_stations(spark):
    rng = random.Random(6)
    grid = []
    log_rows = []
    true_aqi = {}
    for hour in range(48):
        true_aqi[at(hour)] = rng.uniform(40, 110)
        grid += [
            make_reading(hour, 23.75, lat=21.0, lon=lon)
            for lon in (105.0, 105.25, 105.5, 109.0)
        ]
        for uid, lon in enumerate((105.0, 105.01, 105.5, 105.49)):
            log_rows.append(
                make_log_row(
                    str(uid), hour, f"{rng.gauss(true_aqi[at(hour)], 4):.0f}", lon=lon
                )
            )
        log_rows.append(make_log_row("off scale", hour, "999"))
    fused = records(
        surfaces.fuse_with_grid(make_log_df(spark, log_rows), lake_rows(spark, grid))
    )
    near, between, far = (
        [row for row in fused if row["lon"] == lon] for lon in (105, 105.25, 109)
    )

    def compute_rmse(rows, column):
        return np.sqrt(
            np.mean([(row[column] - true_aqi[row["hour_start"]]) ** 2 for row in rows])
        )

    assert len(fused) == len(grid)
    assert compute_rmse(between, "fused_aqi") < compute_rmse(between, "grid_aqi") / 2
    assert compute_rmse(near, "fused_aqi") == pytest.approx(
        near[0]["uncertainty"], rel=0.3
    )
    assert near[0]["uncertainty"] < between[0]["uncertainty"] < far[0]["uncertainty"]
    assert all(
        row["fused_aqi"] == row["grid_aqi"] and row["stations"] == 0 for row in far
    )


def test_fusion_reduces_error_on_held_out_sample_stations(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "station_log")
    is_held_out = xxhash64("uid") % 4 == 0
    fused_df = surfaces.fuse_with_grid(
        log_df.filter(~is_held_out), read_table(spark, sample_dir, "lake_readings")
    )
    held_out_df = surfaces.snap_readings_to_grid(log_df.filter(is_held_out)).filter(
        "aqi <= 500"
    )
    joined_df = held_out_df.withColumn("hour_start", hour_start(epoch_hour("dt"))).join(
        fused_df, ["hour_start", "lat", "lon"]
    )
    mse_df = joined_df.selectExpr(
        "avg(pow(fused_aqi - aqi, 2))", "avg(pow(grid_aqi - aqi, 2))"
    )
    fused_mse, grid_mse = mse_df.first()
    assert fused_mse < grid_mse


def test_daily_storm_fixes_end_at_exactly_23_00(spark):
    times = [at(0), at(0), at(0.5), at(23), at(23, seconds=0.5), at(24), at(-1), None]
    tracks_df = table(
        spark, STORM_FIX_SCHEMA, ({"observed_at": time} for time in times)
    )
    result_df = storms.get_storm_fixes_by_day(tracks_df, at().date())
    assert [row["time_step"] for row in records(result_df)] == [1, 1, 2, 3]


def test_storm_exposure_counts_each_hour_once_and_requires_previous_day(spark):
    centre = {"storm_id": "A", "lat": 21.5, "lon": 105.0}
    fixes = [centre | {"observed_at": at(hour)} for hour in (0, 0.5, 1)]
    rows = [make_reading(0, 8.0), make_reading(-24, 20.0), make_reading(1, 99.0)]
    rows += [make_reading(hour, lat=21.96) for hour in (0, -24)]
    result_df = storms.compute_storm_exposure(
        table(spark, STORM_FIX_SCHEMA, fixes), lake_rows(spark, rows)
    )
    assert values(result_df) == [("A", 1, 1, 8.0, 20.0)]
