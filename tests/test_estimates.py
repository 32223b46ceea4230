"""The approximate jobs must stay within their stated error bounds of the exact result."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from civicroster.expected import expected_sql, with_dependencies
from civicroster.plans.crm.accounts import approx_customer_reach
from civicroster.plans.market.coverage import approx_frequent_titles
from civicroster.plans.market.technologies import (
    approx_population_quantiles,
    lookalike_tech_stacks,
)
from tests.builders import write_feeds
from tests.compare import collect_sorted_rows, run_sql
from tests.session import (
    LARGE_DATA_CONF,
    run_and_measure_shuffle,
    get_sample_feeds_dir,
    settings,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Synthetic feeds with very large tech stacks and cardinality above any sketch's capacity."""
    rng = Random(1)
    contacts = [
        {
            "place_id": f"P{i % 3 and i % 500}",
            "emails": f"user{rng.randrange(50_000)}@a.example",
            "title": f"title {int(rng.paretovariate(0.5))}" if i % 2 else f"rare {i}",
        }
        for i in range(80_000)
    ]
    places = [
        {"place_id": f"P{i}", "pop_estimate_2022": str(rng.randrange(-5, 10**6))}
        for i in range(30_000)
    ]
    stacks = {place["place_id"]: ["Common"] for place in places}
    for group, size in enumerate([5, 6, 7, 8, 10, 12, 20, 40, 63, 100] * 6):
        shared_techs = rng.sample(range(1000), size)
        for member in range(3):
            extra_techs = rng.sample(range(1000, 2000), rng.randrange(size // 4 + 1))
            stacks[f"F{group}-{member}"] = [
                *shared_techs[rng.randrange(size // 8 + 1) :],
                *extra_techs,
            ]
    # Add a large cluster of stacks that are pairwise similar but not near-duplicates.
    for member in range(200):
        stacks[f"C{member}"] = [*range(20), *(f"{member}-{i}" for i in range(4))]
    techstacks = [
        {"place_id": place, "name": str(n)}
        for place, names in stacks.items()
        for n in names
    ]
    mappings = [
        {"place_id": f"P{i}", "customer_id": f"C{step}", "external_crm_id": "x"}
        for step in (1, 7, 499)
        for i in range(0, 500, step)
    ]
    feeds = {"places": places, "contacts": contacts, "techstacks": techstacks}
    return write_feeds(
        tmp_path_factory.mktemp("crowded"), **feeds, customer_mappings=mappings
    )


@pytest.fixture(scope="module")
def sample_dir() -> str:
    return get_sample_feeds_dir("sf0.1")


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(data_dir, with_dependencies(sql)))


def test_customer_reach_is_within_error_bounds(spark, data_dir):
    exact = dict(
        collect_sorted_rows(run_sql(data_dir, expected_sql("exact_customer_reach")))
    )
    estimated = dict(collect_sorted_rows(approx_customer_reach(spark, data_dir)))
    assert exact
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_population_quantiles_are_within_error_bounds(spark, data_dir):
    populations_by_tech = defaultdict(list)
    query = "SELECT technology, population FROM technology_uses JOIN populations USING (place_id)"
    for technology, population in run_reference_sql(
        data_dir, f"{query} WHERE population IS NOT NULL"
    ):
        populations_by_tech[technology].append(population)

    estimates = collect_sorted_rows(approx_population_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, len(values)) for name, values in populations_by_tech.items()
    ]
    for technology, count, *quantiles in estimates:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            rank = populations_by_tech[technology].index(value)
            assert rank <= (probability + 0.01) * count + 1
            assert (
                rank + populations_by_tech[technology].count(value)
                >= (probability - 0.01) * count - 1
            )


def test_frequent_titles_are_within_error_bounds(spark, data_dir):
    titles = run_reference_sql(
        data_dir, "SELECT lower(trim(title, ' ')) FROM clean_contacts"
    )
    exact = Counter(title for (title,) in titles if title)
    estimated = dict(collect_sorted_rows(approx_frequent_titles(spark, data_dir)))
    assert estimated.keys() >= {
        title for title in exact if exact[title] >= 0.002 * exact.total()
    }
    for title, estimate in estimated.items():
        assert exact[title] >= 0.0015 * exact.total()
        assert abs(estimate - exact[title]) <= 0.0005 * exact.total()


def brute_force_max_similarities(stacks: dict[str, set]) -> dict[str, float]:
    """Return each stack's highest Jaccard similarity to any other stack by comparing all pairs."""
    names = list(set().union(*stacks.values()))
    vectors = np.array(
        [[name in stack for name in names] for stack in stacks.values()], float
    )
    overlaps = vectors @ vectors.T
    sizes = vectors.sum(axis=1)
    np.fill_diagonal(overlaps, 0)
    return dict(
        zip(
            stacks,
            (overlaps / (sizes + sizes[:, None] - overlaps)).max(axis=1),
            strict=True,
        )
    )


def test_lookalikes_are_within_error_bounds(spark, data_dir):
    query = "SELECT place_id, list(technology) FROM technology_uses GROUP BY place_id"
    stacks = {
        place: set(names)
        for place, names in run_reference_sql(data_dir, query)
        if len(names) >= 5
    }

    def jaccard_similarity(a: str, b: str) -> float:
        overlap = len(stacks[a] & stacks[b])
        return overlap / (len(stacks[a]) + len(stacks[b]) - overlap)

    rows = collect_sorted_rows(lookalike_tech_stacks(spark, data_dir))
    similarities = {place: value for place, _, value in rows}
    assert len(similarities) == len(rows)
    assert all(
        a != b and 0.7 <= value == jaccard_similarity(a, b) for a, b, value in rows
    )

    exact_max = brute_force_max_similarities(stacks)
    hits = [
        similarities.get(place, 0) >= value - 0.1
        for place, value in exact_max.items()
        if value >= 0.7
    ]
    assert sum(hits) >= int(0.97 * len(hits))


def test_lookalikes_find_core_stack_and_near_duplicates_in_large_clusters(
    spark, feeds_with
):
    stacks = {
        f"C{n}": [*range(20), *(f"{n}-{i}" for i in range(4))] for n in range(2000)
    }
    stacks["core"] = list(range(20))
    for n in range(2000):
        stacks[f"T{n}"] = [
            *range(100, 120),
            f"own {n}",
            *(f"{n // 2}+{i}" for i in range(3)),
        ]
    techstacks = [
        {"place_id": place, "name": str(n)}
        for place, names in stacks.items()
        for n in names
    ]
    rows = lookalike_tech_stacks(spark, feeds_with(techstacks=techstacks)).collect()
    assert sum(row.lookalike_id == "core" for row in rows) >= 0.99 * 2000
    assert sum(row.similarity == 23 / 25 for row in rows) >= 0.99 * 2000


def test_shuffle_size_is_bounded_for_disjoint_stacks(spark, feeds_with):
    stacks = {f"U{n}": [f"{n}-{i}" for i in range(5)] for n in range(2000)}
    stacks |= {"nine": range(9), "ten": range(10)}
    techstacks = [
        {"place_id": place, "name": str(n)}
        for place, names in stacks.items()
        for n in names
    ]
    data_dir = feeds_with(techstacks=techstacks)
    with settings(spark, LARGE_DATA_CONF):
        rows, shuffle_size = run_and_measure_shuffle(
            spark, lambda: lookalike_tech_stacks(spark, data_dir)
        )
    assert sorted(rows) == [("nine", "ten", 0.9), ("ten", "nine", 0.9)]
    assert shuffle_size < 2000 * len(stacks)
