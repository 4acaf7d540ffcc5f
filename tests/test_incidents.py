import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from seamark.domain.columns import ALERT_TIME, OPERATIONS
from seamark.operators.components import connected_components
from seamark.plans.insights import duckdb_sql, incidents
from tests.support.cases import parametrize_queries
from tests.support.tables import (
    Tables,
    create_df,
    write_table,
    to_dicts,
    to_sorted_tuples,
)

START = datetime(1969, 12, 31, 23, 0, tzinfo=UTC)

parametrize_duplicate_alert_queries = parametrize_queries(
    duckdb_sql, incidents.duplicate_alert_pairs, incidents.duplicate_alert_clusters
)


def create_operations_store(spark, folder, alerts):
    """Create an operations store from (latitude, longitude, minutes since START) tuples."""
    rows = [
        {
            "operation_id": index,
            "latitude": lat,
            "longitude": lon,
            ALERT_TIME: START + timedelta(minutes=minute),
        }
        for index, (lat, lon, minute) in enumerate(alerts)
    ]
    write_table(
        folder,
        OPERATIONS,
        f"operation_id bigint, latitude double, longitude double, {ALERT_TIME} timestamp",
        rows,
    )
    return Tables(spark, folder)


@parametrize_duplicate_alert_queries
def test_query_matches_duckdb(assert_matches_everywhere, query, sql):
    assert_matches_everywhere(query, sql)


@parametrize_duplicate_alert_queries
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_duplicate_detection_handles_pole_antimeridian_chains_and_dense_clusters(
    request, tmp_path, session, query, sql
):
    rng = random.Random(5)
    alerts = [
        (90 - rng.random() / 25, rng.uniform(-180, 180), rng.uniform(0, 400))
        for _ in range(90)
    ]
    for sign in (1, -1) * 75:
        alerts.append(
            (rng.random() / 20, sign * (180 - rng.random() / 30), rng.randrange(400))
        )
    alerts += [(10 + step * 0.0179, 20, step * 30) for step in range(150)]
    for cluster in (0, 1, 2) * 50:
        alerts.append(
            (
                30 + 0.0185 * cluster + rng.random() / 1000,
                40 + rng.random() / 300,
                rng.random(),
            )
        )
    alerts += [(-5, 5, 0)] * 20 + [
        (-5, 5, 30 + 1 / 60e6),
        (95, 0, 0),
        (95, 0, 0),
        (None, 0, 0),
        (float("nan"), 0, 0),
    ]
    rng.shuffle(alerts)
    create_operations_store(
        request.getfixturevalue(session), tmp_path, alerts
    ).assert_matches(query, sql)


def test_dense_cluster_forms_one_incident_without_enumerating_pairs(spark, tmp_path):
    rng = random.Random(6)
    alerts = [
        (47 + rng.random() / 20, -3 + rng.random() / 20, rng.random() * 90)
        for _ in range(100_000)
    ]
    clusters_df = create_operations_store(spark, tmp_path, alerts).run(
        incidents.duplicate_alert_clusters
    )
    assert to_sorted_tuples(clusters_df.drop("operation_id").distinct()) == [
        (0, len(alerts))
    ]


@pytest.mark.parametrize(("km_apart", "n_incidents"), [(1.95, 1), (2.05, 2)])
def test_two_dense_clusters_with_outliers_resolve_without_pairwise_comparison(
    spark, tmp_path, km_apart, n_incidents
):
    rng = random.Random(9)
    lat_offset = km_apart / 111.195
    dense_alerts = [
        (47 + cluster * lat_offset + rng.random() / 1e5, -3, rng.random())
        for cluster in (0, 1) * 100_000
    ]
    outliers = [(47 - 0.0015, -3, 2), (47 + lat_offset + 0.0015, -3, 2)]
    clusters_df = create_operations_store(spark, tmp_path, dense_alerts + outliers).run(
        incidents.duplicate_alert_clusters
    )
    sizes = [
        size
        for _, size in to_sorted_tuples(clusters_df.drop("operation_id").distinct())
    ]
    assert sizes == [200_002 // n_incidents] * n_incidents


def test_connected_components_handles_chains_stars_and_pairs(strained):
    groups = [
        range(0, 300),
        range(1000, 1200),
        *(range(start, start + 2) for start in range(2000, 2100, 2)),
    ]
    edges = [(node - 1, node) for node in groups[0][1:]] + [
        (node, group[0]) for group in groups[1:] for node in group[1:]
    ]
    nodes_by_component = {}
    for node, component in to_sorted_tuples(
        connected_components(create_df(strained, "one bigint, other bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def to_unit_vectors(coordinates):
    lat, lon = np.radians(np.array(coordinates, dtype=float).reshape(-1, 2)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)[None]) ** 2).sum(axis=2)


def compute_reference_kmeans_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        costs = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=costs / costs.sum()))
    previous_labels = None
    while not np.array_equal(
        labels := squared_distances(points, centroids).argmin(axis=1), previous_labels
    ):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        previous_labels = labels
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_valid_hotspots(tables):
    has_valid_coordinates = "latitude between -90 and 90 and longitude between -180 and 180 and not isnan(latitude + longitude)"
    operations = to_dicts(
        tables.sql(
            f"from operations where {has_valid_coordinates} order by operation_id"
        )
    )
    rows = to_sorted_tuples(tables.run(incidents.incident_hotspots))
    assert [row[0] for row in rows] == [
        operation["operation_id"] for operation in operations
    ]
    coordinates = [
        (operation["latitude"], operation["longitude"]) for operation in operations
    ]
    hotspots = sorted({row[1:] for row in rows})
    k = min(20, len(set(coordinates)))
    assert [hotspot[0] for hotspot in hotspots] == list(range(1, k + 1))
    if rows:
        points = to_unit_vectors(coordinates)
        distances = squared_distances(
            points, to_unit_vectors([hotspot[1:] for hotspot in hotspots])
        )
        assigned_distances = distances[
            np.arange(len(rows)), [row[1] - 1 for row in rows]
        ]
        assert (
            np.sqrt(assigned_distances) - np.sqrt(distances.min(axis=1))
        ).max() * 6_371_000 < 0.001
        assert (
            assigned_distances.sum()
            <= 1.25
            * min(compute_reference_kmeans_cost(points, k, seed) for seed in range(10))
            + 1e-18
        )


def test_hotspot_cost_is_within_tolerance_of_reference_kmeans(tables):
    assert_valid_hotspots(tables)


@pytest.mark.parametrize(
    "shape",
    [
        "few places",
        "twenty close places",
        "one harbour",
        "date line",
        "crowd and strays",
    ],
)
def test_hotspots_handle_edge_case_distributions(spark, tmp_path, shape):
    rng = random.Random(7)
    coordinates = {
        "few places": [(0, 0), (0, 180), (45.5, 3)] * 30,
        "twenty close places": [(47 + step * 1e-7, -3) for step in range(19)] * 3
        + [(-47, 177)],
        "one harbour": [
            (rng.gauss(47, 0.001), rng.gauss(-3, 0.001)) for _ in range(800)
        ],
        "date line": [
            (rng.gauss(-15, 1), (rng.gauss(0, 1) + 360) % 360 - 180) for _ in range(800)
        ],
        "crowd and strays": [
            (rng.gauss(47, 0.01), rng.gauss(-3, 0.01)) for _ in range(1500)
        ]
        + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(12)],
    }[shape]
    assert_valid_hotspots(
        create_operations_store(spark, tmp_path, [(*point, 0) for point in coordinates])
    )
