"""Test the distributed operators against brute-force results on skewed and edge-case inputs."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from civicroster.operators import components
from civicroster.operators.components import connected_components
from civicroster.operators.cooccurrence import ITEMS_PER_STRIP, count_shared_places
from civicroster.operators.frames import top_rows_per_group
from civicroster.operators.hierarchy import Hierarchy
from civicroster.operators.joins import salted_join, skew_join, star_edges
from civicroster.operators.spatial import find_nearest_site, find_pairs_within_radius
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.session import (
    LARGE_DATA_CONF,
    get_physical_plan,
    run_and_measure_shuffle,
    settings,
)

LOW_SKEW_THRESHOLD_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}
POINT_SCHEMA = "id string, lat double, long double"


def with_hot_key(spark, num_rows: int):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark):
    skewed_df = with_hot_key(spark, 30_000)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        totals_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
            F.sum("count"), F.max("id")
        )
        assert totals_df.collect() == [(10_000**2 + 20_000, 29_999)]
        assert "skew=true" in get_physical_plan(totals_df)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        skew_join(spark.range(1), make_df(spark, "id int", [(0,)]), "id")


def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    skewed_df = with_hot_key(spark, 600)
    with settings(spark, LARGE_DATA_CONF):
        joined_df = salted_join(
            skewed_df, skewed_df.toDF("other", "key"), "key", rows_per_salt=5
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(skewed_df.toDF("other", "key"), "key")
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_star_edges_link_group_members_to_leader(spark):
    edges_df = star_edges(with_hot_key(spark, 30), "key", "id")
    assert collect_sorted_rows(edges_df.select("leader", "id")) == [
        (0, member) for member in range(3, 30, 3)
    ]


def test_top_rows_per_group_applies_limit_before_shuffle(spark):
    top_df = top_rows_per_group(
        with_hot_key(spark, 30), "key", [F.desc("id")], 2, "number"
    )
    assert collect_sorted_rows(top_df.filter("key = 0").select("number", "id")) == [
        (1, 27),
        (2, 24),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(150), 150)
    star = [(250, leaf) for leaf in range(200, 250)]
    edges = [
        *pairwise(chain),
        *star,
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (400, 400),
    ]
    expected_groups = [range(150), range(200, 251), range(300, 303)]
    result_df = connected_components(make_df(spark, "a int, b int", edges))
    assert collect_sorted_rows(result_df) == [
        (node, group[0], len(group)) for group in expected_groups for node in group
    ]


def test_large_star_is_contracted_in_two_iterations(spark, monkeypatch):
    merge_targets_spy = Mock(wraps=components._merge_targets)
    monkeypatch.setattr(components, "_merge_targets", merge_targets_spy)
    star_df = spark.range(1, 5000).withColumn("hub", F.lit(2500).cast("long"))
    assert collect_sorted_rows(
        connected_components(star_df).drop("node").distinct()
    ) == [(1, 4999)]
    assert merge_targets_spy.call_count == 2


def test_hierarchy_with_deep_chains_and_cycles(spark):
    rng = Random(2)
    node_ids = iter(rng.sample(range(1000), 1000))
    parents = {}
    for length, is_cycle in [
        (1, False),
        (37, False),
        (2, True),
        (3, True),
        (16, True),
        (21, True),
    ]:
        chain = [next(node_ids) for _ in range(length)]
        parents.update(pairwise([*chain, chain[0] if is_cycle else None]))
    for _ in range(120):
        parents[next(node_ids)] = rng.choice([*parents, *list(parents)[-1:] * 200])

    def get_ancestor_path(node) -> list:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        return path

    paths = {node: get_ancestor_path(node) for node in parents}
    hierarchy = Hierarchy(make_df(spark, "node int, parent int", parents.items()))
    assert collect_sorted_rows(hierarchy.roots()) == sort_rows(
        (
            (node, path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (node, None, None)
        )
        for node, path in paths.items()
    )
    cycle_nodes = [(node,) for node, path in paths.items() if parents[path[-1]] == node]
    assert collect_sorted_rows(hierarchy.ring_members().select("node")) == sort_rows(
        cycle_nodes
    )
    unit_sizes_df = make_df(
        spark, "node int, size bigint", [(node, 1) for node in parents]
    )
    subtree_sizes = Counter(node for path in paths.values() for node in path)
    assert collect_sorted_rows(
        hierarchy.subtree_sums(unit_sizes_df, by=[])
    ) == sort_rows(subtree_sizes.items())


def test_cooccurrence_counts_pairs_across_chunks_of_large_item_set(spark):
    rng = Random(3)
    items = range(2 * ITEMS_PER_STRIP + 2)
    item_sets = [
        items,
        *(sorted(rng.sample(items, size)) for size in (1, 2, 30, 30, 70)),
    ]
    place_items = [
        (place_id, item)
        for place_id, item_set in enumerate(item_sets)
        for item in item_set
    ]
    expected = Counter(
        pair for item_set in item_sets for pair in combinations(item_set, 2)
    )
    result_df = count_shared_places(
        make_df(spark, "place_id int, item int", place_items), "item"
    )
    assert {
        (row.item_a, row.item_b): row.entities_both for row in result_df.collect()
    } == expected


def test_cooccurrence_avoids_enumerating_pairs_for_hot_place(spark):
    """The hot place alone has five billion pairs, so they must be looked up, not enumerated."""
    items_df = spark.range(100_000).toDF("item")
    hot_place_df = items_df.filter("item > 0").withColumn(
        "place_id", F.lit(-1).cast("long")
    )
    place_items_df = hot_place_df.union(
        items_df.withColumn("place_id", F.floor(F.col("item") / 2))
    )
    actual = collect_sorted_rows(
        count_shared_places(place_items_df, "item", at_least=2)
    )
    assert actual == [(item, item + 1, 2, 2, 2) for item in range(2, 100_000, 2)]


def generate_points(seed: int, count: int) -> list[tuple[str, float, float]]:
    """Generate points around a dense city, near the North Pole and across the antimeridian."""
    rng, points = Random(seed), []
    areas = [
        (40, -75, 0.01, 0.01),
        (40, -75, 1, 1),
        (89.9, 0, 0.1, 180),
        (0, 180, 0.05, 0.05),
    ]
    for index in range(count):
        center_lat, center_long, lat_delta, long_delta = rng.choice(areas)
        long = center_long + rng.uniform(-long_delta, long_delta)
        lat = center_lat + rng.uniform(-lat_delta, lat_delta)
        points.append((f"{seed}-{index}", lat, (long + 180) % 360 - 180))
    return points


def reference_distance_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat: float, long: float) -> tuple:
        lat, long = math.radians(lat), math.radians(long)
        return (
            math.cos(lat) * math.cos(long),
            math.cos(lat) * math.sin(long),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*a[1:]), to_unit_vector(*b[1:])) / 2)
    )


def test_pairs_within_radius_match_brute_force(spark):
    points = sorted(generate_points(4, 200))
    distances = {
        (a[0], b[0]): reference_distance_km(a, b) for a, b in combinations(points, 2)
    }
    actual = collect_sorted_rows(
        find_pairs_within_radius(make_df(spark, POINT_SCHEMA, points), [], radius_km=2)
    )
    assert [row[:2] for row in actual] == [
        pair for pair, km in distances.items() if km <= 2
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [distances[row[:2]] for row in actual]
    )


def test_pairs_within_radius_skip_comparisons_within_same_id(spark):
    hot_id_df = spark.range(100_000).selectExpr(
        "'hot' AS id", "40 + id / 1e8 AS lat", "-75d AS long"
    )
    neighbour_df = make_df(spark, POINT_SCHEMA, [("next door", 40.0, -75.001)])
    assert (
        find_pairs_within_radius(hot_id_df.union(neighbour_df), [], radius_km=2).count()
        == 100_000
    )


def test_nearest_site_with_subdivided_cells(spark):
    points, sites = generate_points(5, 200), generate_points(6, 60)
    sites += [(f"0-twin-of-{site_id}", lat, long) for site_id, lat, long in sites[:10]]
    nearest = {
        p[0]: min((round(reference_distance_km(p, s), 6), s[0]) for s in sites)
        for p in points
    }
    expected = [
        (point_id, site_id) for point_id, (km, site_id) in nearest.items() if km <= 20
    ]
    result_df = find_nearest_site(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, POINT_SCHEMA, sites),
        radius_km=20,
        sites_per_cell=3,
    )
    assert collect_sorted_rows(result_df.select("id", "other_id")) == sort_rows(
        expected
    )
    assert len(points) / 2 < len(expected) < len(points)


@pytest.mark.parametrize("radius_km", [0, 0.1, 20])
def test_nearest_site_with_uneven_site_density(spark, radius_km):
    """Cover points that coincide with a site, lie in a dense cluster or are far from any site."""
    sites = generate_points(8, 600)
    sites += [
        (f"0-tied-with-{site_id}", lat + 1e-12, long)
        for site_id, lat, long in sites[:10]
    ]
    points = generate_points(9, 300) + sites[:20]
    nearest = {
        p[0]: min(
            (round(km, 6), s[0])
            for s in sites
            if (km := reference_distance_km(p, s)) <= radius_km
        )
        for p in points
        if any(reference_distance_km(p, s) <= radius_km for s in sites)
    }
    result_df = find_nearest_site(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, POINT_SCHEMA, sites),
        radius_km,
    )
    expected = [(point_id, site_id) for point_id, (_, site_id) in nearest.items()]
    assert collect_sorted_rows(result_df.select("id", "other_id")) == sort_rows(
        expected
    )


def test_nearest_site_limits_shuffle_per_point_with_dense_sites(spark):
    rng = Random(7)
    locations = [
        (str(n), rng.uniform(40, 40.3), rng.uniform(-75.3, -75)) for n in range(7000)
    ]
    points, sites = locations[:6000], locations[6000:]
    with settings(spark, LARGE_DATA_CONF):
        actual, shuffle_size = run_and_measure_shuffle(
            spark,
            lambda: find_nearest_site(
                make_df(spark, POINT_SCHEMA, points),
                make_df(spark, POINT_SCHEMA, sites),
                50,
            ),
        )
    expected = {
        (p[0], min(sites, key=lambda s: reference_distance_km(p, s))[0])
        for p in points[:200]
    }
    assert len(actual) == len(points)
    assert expected <= {row[:2] for row in actual}
    assert shuffle_size < 150 * len(points)
