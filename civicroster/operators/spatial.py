"""Spatial distance joins, implemented as equi-joins on a 3D Cartesian grid over the globe."""

from collections.abc import Iterable, Sequence
from itertools import product
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicroster.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from civicroster.operators.frames import count_rows, union_all
from civicroster.operators.joins import salted_join, skew_join
from civicroster.sources.scratch import materialize, materialize_with_count

AXES = ("x", "y", "z")
_POINT_COLUMNS = ("id", "lat", "long")
# Distances are compared at six decimals, so anything this close to the minimum may still tie.
TIE_TOLERANCE_KM = 1e-5
SITES_PER_CELL = 64
CELLS_PER_EDGE = 4
# A cell's neighbourhood covers four times its area and may have three times the mean site density.
MEAN_CELLS_PER_LIST = 12


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(cartesian_km(F.col("lat"), F.col("long")))


def _grid_cell(edge_km: float | Column) -> Column:
    return F.struct(*(F.floor(F.col(axis) / edge_km).alias(axis) for axis in AXES))


def _neighbouring_cells(edge_km: float) -> Column:
    """Explode a point into the eight cells that cover everything within half an edge of it."""
    min_index = {axis: F.floor(F.col(axis) / edge_km - 0.5) for axis in AXES}
    cells = (
        F.struct(
            *(
                (min_index[axis] + offset).alias(axis)
                for axis, offset in zip(AXES, offsets, strict=True)
            )
        )
        for offsets in product((0, 1), repeat=3)
    )
    return F.explode(F.array(*cells))


def _intersects_surface(edge_km: float) -> Column:
    """Check whether ``cell`` intersects the Earth's surface. Only such cells can contain points."""
    centre = [F.abs(F.col("cell")[axis] + 0.5) for axis in AXES]
    min_radius, max_radius = (
        _euclidean_norm((coord + offset) * edge_km for coord in centre)
        for offset in (-0.5, 0.5)
    )
    return F.lit(EARTH_RADIUS_KM).between(min_radius, max_radius)


def _distance() -> Column:
    return haversine_km(
        F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long")
    )


def _alias_as_other(*extra_cols: Column | str) -> list[Column | str]:
    return [
        *(F.col(name).alias(f"other_{name}") for name in ("id", "lat", "long")),
        *extra_cols,
    ]


def find_pairs_within_radius(
    points: DataFrame, blocking_keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Find pairs of points that match on ``blocking_keys`` and are at most ``radius_km`` apart.

    ``points`` has an ``id``, ``lat`` and ``long``. The result has ``id < other_id`` and their
    ``distance_km``, once for each pair of their rows. Points are joined to the distinct ids in
    their cells before the full rows, so rows with the same id are never compared with each other.
    """
    edge_km = 2 * (radius_km + TIE_TOLERANCE_KM)
    points_xyz = _with_cartesian_coordinates(points)
    probes = points_xyz.select(
        *blocking_keys, "id", "lat", "long", _neighbouring_cells(edge_km).alias("cell")
    )
    others = points_xyz.select(
        _alias_as_other(*blocking_keys, _grid_cell(edge_km).alias("cell"))
    )
    join_keys = [*blocking_keys, "cell"]
    ids_by_cell = others.select(*join_keys, "other_id").distinct()
    candidates = salted_join(ids_by_cell, probes, join_keys).filter(
        F.col("id") < F.col("other_id")
    )
    return (
        skew_join(candidates, others, [*join_keys, "other_id"])
        .select("id", "other_id", _distance().alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Find each point's nearest site within the radius, as ``id``, ``other_id``, ``distance_km``.

    Both inputs have one row per ``id`` with ``lat`` and ``long``. Ties go to the lowest site id.

    A single join on a grid sized to the site density resolves points with a nearby site. The rest
    fall back to a hierarchical grid search, which takes several shuffles. Both methods are exact.
    """
    sites = materialize(
        sites.groupBy("lat", "long").agg(F.min("id").alias("id")), "sites"
    )
    edge_km = _estimate_cell_edge_km(
        sites, sites_per_cell / MEAN_CELLS_PER_LIST, 2 * (radius_km + TIE_TOLERANCE_KM)
    )
    is_unresolved = F.col("nearest").isNull()
    first_pass = _with_local_nearest_site(
        points, sites, radius_km, edge_km, sites_per_cell
    )
    first_pass, unresolved_count = materialize_with_count(
        first_pass, "points", is_unresolved
    )
    matches = [first_pass.filter(~is_unresolved).select("id", "nearest")]
    if unresolved_count:
        matches.append(
            _search_hierarchical_grid(
                first_pass.filter(is_unresolved), sites, radius_km, sites_per_cell
            )
        )
    return union_all(matches).select("id", "nearest.other_id", "nearest.distance_km")


def _site_sort_key(other_id: Column, distance_km: Column) -> Column:
    """Build a struct that sorts sites by rounded distance, then by id."""
    rounded = F.round(distance_km, 6).alias("rounded")
    return F.struct(
        rounded, other_id.alias("other_id"), distance_km.alias("distance_km")
    )


def _estimate_cell_edge_km(
    sites: DataFrame, mean_sites: float, max_edge_km: float
) -> float:
    """Estimate the longest edge at which occupied cells average at most ``mean_sites`` sites."""
    edges = [
        max_edge_km / 2 ** (step / 2)
        for step in range(ceil(2 * log2(max_edge_km / TIE_TOLERANCE_KM)))
    ]
    valid_edges = (
        _with_cartesian_coordinates(sites)
        .withColumn("edge", F.explode(F.lit(edges)))
        .groupBy("edge")
        .agg(
            F.count("*").alias("sites"),
            F.approx_count_distinct(_grid_cell(F.col("edge"))).alias("n"),
        )
        .filter(F.col("sites") <= mean_sites * F.col("n"))
    )
    return max((row.edge for row in valid_edges.collect()), default=edges[-1])


def _with_local_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    edge_km: float,
    sites_per_cell: int,
) -> DataFrame:
    """Add each point's ``nearest`` site, or null if its cell's candidates are inconclusive.

    A cell's candidate list has all sites within half an edge of it, so no unlisted site can beat or
    tie with a match closer than that. Cells with too many candidates get no list.
    """
    cell_window = Window.partitionBy("cell").orderBy("lat", "long")
    candidates_by_cell = (
        _with_cartesian_coordinates(sites)
        .select(*_POINT_COLUMNS, _neighbouring_cells(edge_km).alias("cell"))
        .filter(_intersects_surface(edge_km))
        .withColumn("number", F.row_number().over(cell_window))
        .filter(F.col("number") <= sites_per_cell + 1)
        .groupBy("cell")
        .agg(F.collect_list(F.struct(*_POINT_COLUMNS)).alias("around"))
        .filter(F.size("around") <= sites_per_cell)
    )

    def to_sort_key(site: Column) -> Column:
        distance_km = haversine_km(
            F.col("lat"), F.col("long"), site["lat"], site["long"]
        )
        return _site_sort_key(site["id"], distance_km)

    point_cells = _with_cartesian_coordinates(points).select(
        *_POINT_COLUMNS, _grid_cell(edge_km).alias("cell")
    )
    is_resolved = F.col("nearest.distance_km") + TIE_TOLERANCE_KM <= min(
        edge_km / 2, radius_km
    )
    return (
        skew_join(point_cells, candidates_by_cell, "cell", "left")
        .select(
            *_POINT_COLUMNS,
            F.array_min(F.transform("around", to_sort_key)).alias("nearest"),
        )
        .withColumn("nearest", F.when(is_resolved, F.col("nearest")))
    )


def _search_hierarchical_grid(
    points: DataFrame, sites: DataFrame, radius_km: float, sites_per_cell: int
) -> DataFrame:
    """Return the ``id`` and ``nearest`` site of each point that has one within the radius.

    A fixed grid would compare a point with all nearby sites, which is quadratic in dense areas.
    Instead, dense cells are subdivided, and the search descends only into cells that could contain
    a site closer than the nearest found so far (branch and bound).
    """
    edge_km = 2 * (radius_km + TIE_TOLERANCE_KM)
    probes = _with_cartesian_coordinates(points).select(
        *_POINT_COLUMNS, _neighbouring_cells(edge_km).alias("cell")
    )
    probes = probes.withColumn("bound", F.lit(radius_km))
    site_candidates = []
    is_cell = F.col("cell").isNotNull()
    while True:
        site_cells = _with_cartesian_coordinates(sites).select(
            *_POINT_COLUMNS, _grid_cell(edge_km).alias("cell")
        )
        probed_cells = probes.select("cell").distinct()
        cell_counts = count_rows(site_cells, ["cell"], "sites").join(
            probed_cells, "cell", "semi"
        )
        sites_with_counts = skew_join(site_cells, cell_counts, "cell")
        should_split = (F.col("sites") > sites_per_cell) & F.lit(
            edge_km > TIE_TOLERANCE_KM
        )
        sites = materialize(
            sites_with_counts.withColumn("crowded", should_split), "sites"
        )
        cell_matches = skew_join(
            probes, _build_cell_index(sites, edge_km, sites_per_cell), "cell"
        )
        candidates, pending_count = materialize_with_count(
            _prune_candidates(cell_matches), "cells", is_cell
        )
        site_candidates.append(
            candidates.filter(~is_cell).select(*_POINT_COLUMNS, "site.*")
        )
        if not pending_count:
            break
        probes = candidates.filter(is_cell).drop("site")
        sites = sites.filter("crowded")
        edge_km /= CELLS_PER_EDGE

    nearest = F.min(_site_sort_key(F.col("other_id"), F.col("distance_km")))
    return (
        union_all(site_candidates)
        .withColumn("distance_km", _distance())
        .filter(F.col("distance_km") <= radius_km)
        .groupBy("id")
        .agg(nearest.alias("nearest"))
    )


def _build_cell_index(
    sites: DataFrame, edge_km: float, sites_per_row: int
) -> DataFrame:
    """Map each occupied ``cell`` to its entries (``parts``): sites, or subcells if it is dense.

    An entry has a bounding box and the position of a representative site. A cell that is too small
    to subdivide is spread over as many rows as its sites require.
    """
    should_split = F.col("crowded")
    row_bucket = F.pmod(F.hash("id"), F.ceil(F.col("sites") / sites_per_row))
    bounding_box = (
        agg_func(axis).alias(f"{prefix}_{axis}")
        for axis in AXES
        for prefix, agg_func in (("low", F.min), ("high", F.max))
    )
    entries = (
        _with_cartesian_coordinates(sites)
        .groupBy(
            "cell",
            F.when(~should_split, row_bucket).alias("row"),
            F.when(~should_split, F.struct(*_alias_as_other())).alias("site"),
            F.when(should_split, _grid_cell(edge_km / CELLS_PER_EDGE)).alias("inner"),
        )
        .agg(F.min(F.struct(*AXES)).alias("known"), *bounding_box)
    )
    entry = F.struct(*entries.drop("cell", "row").columns)
    return (
        entries.groupBy("cell", "row")
        .agg(F.collect_list(entry).alias("parts"))
        .drop("row")
    )


def _prune_candidates(cell_matches: DataFrame) -> DataFrame:
    """Keep each ``site`` and child ``cell`` that is no further than the point's nearest known site.

    A cell's entries are pruned within their row first, so only the best few are shuffled for
    comparison with those of the point's other cells. Pruning uses Euclidean distance, which ranks
    sites in the same order as great-circle distance.
    """

    def distance_to_site(entry: Column) -> Column:
        return _euclidean_norm(entry["known"][axis] - F.col(axis) for axis in AXES)

    box_distance = _euclidean_norm(
        F.greatest(
            F.col(f"low_{axis}") - coord, coord - F.col(f"high_{axis}"), F.lit(0.0)
        )
        for axis, coord in zip(AXES, map(F.col, AXES), strict=True)
    )
    within_bound = F.col("gap") <= F.col("bound") + TIE_TOLERANCE_KM
    return (
        _with_cartesian_coordinates(cell_matches)
        .withColumn(
            "bound",
            F.least("bound", F.array_min(F.transform("parts", distance_to_site))),
        )
        .select(*_POINT_COLUMNS, *AXES, "bound", F.inline("parts"))
        .select(
            *_POINT_COLUMNS,
            "bound",
            "site",
            F.col("inner").alias("cell"),
            box_distance.alias("gap"),
        )
        .filter(within_bound)
        .withColumn("bound", F.min("bound").over(Window.partitionBy("id")))
        .filter(within_bound)
        .drop("gap")
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))
