"""The models must beat simple baselines on holdout data without leaking it into training."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicroster.expected import with_dependencies
from civicroster.plans.learning.customer_fit import (
    compute_fit_scores,
    score_customer_fit,
)
from civicroster.plans.learning.departments import (
    predict_contact_departments,
    predict_department,
)
from civicroster.plans.learning.matching import learned_contact_matching
from civicroster.plans.learning.stacks import recommend_technologies, segment_entities
from civicroster.plans.learning.sync_risk import (
    score_failure_risk,
    predict_sync_failure,
)
from civicroster.sources.feeds import Feeds
from tests.builders import write_feeds
from tests.compare import collect_sorted_rows, run_sql
from tests.planted import SyntheticContactGenerator, generate_planted_feeds
from tests.session import get_sample_feeds_dir


@pytest.fixture(scope="module", params=["planted", "sample"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return get_sample_feeds_dir("sf0.1")
    return write_feeds(tmp_path_factory.mktemp("planted"), **generate_planted_feeds())


def run_reference_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, with_dependencies(sql)).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_department_accuracy_meets_title_lookup_baseline(spark, data_dir):
    train_pdf = run_reference_sql(
        data_dir,
        """SELECT lower(trim(title, ' ')) AS key, lower(trim(department, ' ')) AS label
        FROM contacts WHERE key <> '' AND label <> '' AND contact_id NOT LIKE '%0'""",
    )
    mode_by_title = train_pdf.groupby("key").label.agg(lambda labels: labels.mode()[0])
    holdout_pdf = (
        predict_department(spark, data_dir)
        .toPandas()
        .dropna(subset="actual_department")
    )
    baseline_labels = holdout_pdf.title.str.strip(" ").str.lower().map(mode_by_title)
    baseline_correct = (
        baseline_labels.fillna(train_pdf.label.mode()[0])
        == holdout_pdf.actual_department
    )
    assert len(holdout_pdf) > 500
    assert (
        holdout_pdf.predicted_department == holdout_pdf.actual_department
    ).mean() >= baseline_correct.mean()


def test_department_model_handles_high_cardinality_labels(spark, feeds_with):
    contacts = [
        {"contact_id": f"{n}{last_digit}", "title": title, "department": f"d{n}"}
        for n in range(300)
        for last_digit, title in zip(
            "1200", [f"unit{n} clerk"] * 3 + [f"head of unit{n}"]
        )
    ]
    predictions = collect_sorted_rows(
        predict_department(spark, feeds_with(contacts=contacts))
    )
    assert [actual == predicted for *_, actual, predicted in predictions] == [
        True
    ] * 600


def test_holdout_departments_do_not_leak_into_predictions(spark, awkward_dir):
    contacts_df = Feeds(spark, awkward_dir).raw("contacts")
    relabelled = F.when(F.col("contact_id").endswith("0"), "Other").otherwise(
        F.col("department")
    )
    before, after = (
        collect_sorted_rows(predict_contact_departments(df).drop("actual_department"))
        for df in (contacts_df, contacts_df.withColumn("department", relabelled))
    )
    assert before == after
    title_label_pairs = {(title.strip().lower(), label) for _, title, label in before}
    assert len(title_label_pairs) == len(dict(title_label_pairs))
    assert set(dict(title_label_pairs).values()) <= {"finance", "parks"}


def split_train_holdout(data_dir: str) -> tuple[dict[str, set], set[tuple]]:
    """Return the training technologies by place and the holdout (place, technology) pairs."""
    usage_pdf = run_reference_sql(
        data_dir,
        """SELECT place_id, name, bool_or(tech_id % 10 IS NOT DISTINCT FROM 0)
        FROM clean_techstacks WHERE place_id IS NOT NULL GROUP BY ALL""",
    )
    train_stacks = defaultdict(set)
    holdout_pairs = set()
    for place, name, is_holdout in usage_pdf.itertuples(index=False):
        if is_holdout:
            holdout_pairs.add((place, name))
        else:
            train_stacks[place].add(name)
    return train_stacks, holdout_pairs


def test_recommendation_recall_beats_popularity_baseline(spark, data_dir):
    train_stacks, holdout_pairs = split_train_holdout(data_dir)
    usage_counts = Counter(name for stack in train_stacks.values() for name in stack)
    ranked_techs = sorted(usage_counts, key=lambda name: (-usage_counts[name], name))
    baseline = {
        (place, name)
        for place, stack in train_stacks.items()
        for name in [name for name in ranked_techs if name not in stack][:5]
    }
    recommendations = set(
        collect_sorted_rows(recommend_technologies(spark, data_dir).drop("pick_no"))
    )
    assert len(recommendations) == len(baseline)
    assert len(recommendations & holdout_pairs) >= 1.2 * len(baseline & holdout_pairs)


def test_recommends_up_to_five_unused_technologies(spark, awkward_dir):
    train_stacks, _ = split_train_holdout(awkward_dir)
    known_techs = set().union(*train_stacks.values())
    recommendations = defaultdict(dict)
    for place, rank, name in collect_sorted_rows(
        recommend_technologies(spark, awkward_dir)
    ):
        recommendations[place][name] = rank
    assert recommendations.keys() <= train_stacks.keys()
    for place, stack in train_stacks.items():
        assert recommendations[place].keys() <= known_techs - stack
        assert (
            list(recommendations[place].values())
            == [1, 2, 3, 4, 5][: len(known_techs - stack)]
        )


def test_segments_meet_minimum_explained_variance(spark, data_dir):
    usage_pdf = run_reference_sql(data_dir, "SELECT * FROM technology_uses")
    usage_matrix = (
        pd.get_dummies(usage_pdf.technology).groupby(usage_pdf.place_id).sum()
    )
    usage_matrix = usage_matrix[usage_matrix.sum(axis=1) >= 3]
    vectors = usage_matrix.div(np.sqrt(usage_matrix.sum(axis=1)), axis=0)
    segments_pdf = segment_entities(spark, data_dir).toPandas().set_index("place_id")

    assert segments_pdf.technology_count.to_dict() == usage_matrix.sum(axis=1).to_dict()
    assert set(segments_pdf.segment) == set(range(6))
    squared_errors = (
        vectors - vectors.groupby(segments_pdf.segment).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= 0.93 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("stacks", [["abc"], ["abc", "xyz"]])
def test_identical_stacks_share_a_segment_on_small_inputs(spark, feeds_with, stacks):
    techstacks = [
        {"place_id": place, "name": name}
        for stack in [*stacks, "a b"]
        for place in (f"{stack}-1", f"{stack}-2", None)
        for name in stack * 2
    ]
    rows = collect_sorted_rows(
        segment_entities(spark, feeds_with(techstacks=techstacks))
    )
    assert len(rows) == 2 * len(stacks)
    assert len({(place[:3], segment) for place, _, segment in rows}) == len(stacks)


def test_customer_fit_auc_beats_population_baseline(spark, data_dir):
    scored_pdf = score_customer_fit(spark, data_dir).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        run_reference_sql(data_dir, "SELECT * FROM populations")
    )
    baseline_auc = area_under_roc(
        holdout_pdf.mapped, holdout_pdf.population.fillna(-np.inf)
    )
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(holdout_pdf.mapped, holdout_pdf.score) >= baseline_auc + 0.02


def test_holdout_mappings_do_not_leak_into_fit_scores(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    before, after = (
        dict(
            compute_fit_scores(feeds.places, feeds.techstacks, df)
            .select("place_id", "score")
            .collect()
        )
        for df in (feeds.mappings, feeds.mappings.where("place_id NOT RLIKE '[0-3]$'"))
    )
    assert len(set(before.values())) > 1
    assert before == pytest.approx(after, abs=1e-9)


def test_sync_risk_is_calibrated_and_beats_customer_failure_rate_baseline(
    spark, data_dir
):
    train_pdf = run_reference_sql(
        data_dir,
        """SELECT customer_id, bool_or(lower(trim(synced_status, ' ')) LIKE 'failed%') AS failed
        FROM filter_keyed_sync JOIN iso_times ON text = last_synced_at
        WHERE synced_status IS NOT NULL AND instant < '2024-05-01'
        GROUP BY contact_id, customer_id, instant""",
    )
    scored_pdf = predict_sync_failure(spark, data_dir).toPandas()
    failure_rates = scored_pdf.customer_id.map(
        train_pdf.groupby("customer_id").failed.mean()
    )
    baseline_auc = area_under_roc(
        scored_pdf.failed, failure_rates.fillna(train_pdf.failed.mean())
    )
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.failed.mean(), abs=0.05)
    assert area_under_roc(scored_pdf.failed, scored_pdf.risk) >= baseline_auc + 0.05


def test_future_outcomes_do_not_leak_into_risk_scores(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    sync_df = feeds.raw("contact_sync_status")
    status = F.col("synced_status")
    is_future = F.col("last_synced_at").startswith("2024-05-09") & status.isNotNull()
    relabelled_df = sync_df.withColumn(
        "synced_status", F.when(is_future, "failed").otherwise(status)
    )
    before, after = (
        {
            row[:3]: row.risk
            for row in score_failure_risk(df, feeds.raw("contacts")).collect()
        }
        for df in (sync_df, relabelled_df)
    )
    assert all(0 < risk < 1 for risk in before.values())
    assert before == pytest.approx(after, abs=1e-9)


def test_matching_finds_injected_duplicates(spark, feeds_with):
    generator = SyntheticContactGenerator(1)
    contacts = [generator.person(f"a{n}") for n in range(1500)]
    updates = [generator.changed(contact) for contact in contacts[200:700]]
    duplicates = [
        generator.changed(contacts[n], contact_id=f"b{n}") for n in range(200)
    ]
    data_dir = feeds_with(contacts=contacts + duplicates, contact_updates=updates)

    scored_pairs = collect_sorted_rows(learned_contact_matching(spark, data_dir))
    is_true_match = [
        a[1:] == b[1:] for a, b, probability in scored_pairs if probability >= 0.5
    ]
    assert sum(is_true_match) >= 0.95 * len(duplicates)
    assert sum(is_true_match) >= 0.95 * len(is_true_match)


def test_matching_uses_full_field_values_and_handles_large_blocks(spark, feeds_with):
    generator = SyntheticContactGenerator(2)
    contacts = [generator.person(f"a{n}") for n in range(600)]
    job_changers = [
        {
            **original,
            **generator.job(),
            "contact_id": f"b{n}",
            "title": "New",
            "emails": f"{n}@b; {original['emails']}",
        }
        for n, original in enumerate(contacts[:50])
    ]
    # Many contacts share a first name and phone number, but only one pair is a true duplicate.
    large_block = [
        generator.person(f"c{n}") | {"first_name": "Jo", "phone": "5551234"}
        for n in range(300)
    ]
    large_block += [
        {
            **large_block[7],
            "contact_id": "d7",
            "last_name": large_block[7]["last_name"][:-1],
        }
    ]
    large_block[-1] |= {"emails": None, "place_id": None}
    phones = {
        "e1": "1-202-555-0100",
        "e2": "202-555-0100",
        "f1": "+442079460001",
        "f2": "+442079460099",
    }
    phone_cases = [
        {"contact_id": key, "first_name": "Al", "phone": phone}
        for key, phone in phones.items()
    ]
    compound_name_cases = [
        {"contact_id": f"g{n}", "first_name": name, "phone": "5559876"}
        for n, name in enumerate(["Mary Ann", "Mary Jo"])
    ]
    data_dir = feeds_with(
        contacts=contacts
        + job_changers
        + large_block
        + phone_cases
        + compound_name_cases
    )

    scores = {
        (a, b): probability
        for a, b, probability in collect_sorted_rows(
            learned_contact_matching(spark, data_dir)
        )
    }
    assert all(scores[f"a{n}", f"b{n}"] > 0.5 for n in range(50))
    assert {("c7", "d7"), ("e1", "e2")} <= scores.keys()
    assert not {("f1", "f2"), ("g0", "g1")} & scores.keys()
    assert len(scores) < 10 * len(large_block)


def collect_scored_pairs(spark, data_dir: str) -> set[tuple[str, str]]:
    return {
        (a, b)
        for a, b, _ in collect_sorted_rows(learned_contact_matching(spark, data_dir))
    }


@pytest.mark.parametrize("size", [24, 25, 5000])
def test_matching_scores_true_pairs_regardless_of_block_size(spark, feeds_with, size):
    # These names and email addresses are synthetic.
    known_contacts = {
        "misspelt1": ("Smith", "Clerk", "a@a.example"),
        "misspelt2": ("Smyth", None, "b@a.example"),
        "short1": ("Kowalski", "Mayor", None),
        "short2": ("K.", "Judge", None),
        "address1": ("Garcia", "Nurse", "c@a.example; d@a.example"),
        "address2": ("Nguyen", "Coach", "d@a.example; e@a.example"),
        "title1": ("Ivanova", "Archivist", None),
        "title2": ("Dubois", "Archivst", None),
        "rank1": ("Tanaka", "Harbour Master", None),
        "rank2": ("Okafor", "Harbour Master II", None),
        "nameless": (None, None, None),
    }
    generator = SyntheticContactGenerator(3)
    rows = known_contacts | {
        f"z{n}": (generator.word(), generator.word(), None)
        for n in range(size - len(known_contacts))
    }
    blocking_fields = {"first_name": "Jo", "phone": "5551234"}
    contacts = [
        {
            **blocking_fields,
            "contact_id": key,
            "last_name": last,
            "title": title,
            "emails": emails,
        }
        for key, (last, title, emails) in rows.items()
    ]

    scored_pairs = collect_scored_pairs(spark, feeds_with(contacts=contacts))
    match_types = ("misspelt", "short", "address", "title", "rank")
    assert {
        (f"{match_type}1", f"{match_type}2") for match_type in match_types
    } <= scored_pairs
    assert sum("nameless" in pair for pair in scored_pairs) == size - 1
    assert len(scored_pairs) < 12 * size


def test_matching_scores_all_similar_names_with_shared_email(spark, feeds_with):
    # The names and the email address are synthetic.
    generator = SyntheticContactGenerator(4)
    last_names = (
        ["smith"] * 30
        + ["smyth", "mith", "sm", None]
        + [generator.word() for _ in range(30)]
    )
    names = [
        (first, last)
        for first in ("j", "jon", "jan", "jonas", "judith")
        for last in last_names
    ]
    contacts = [
        {
            "contact_id": f"a{n}",
            "first_name": first,
            "last_name": last,
            "emails": "all@a.example",
        }
        for n, (first, last) in enumerate(names)
    ]
    data_dir = feeds_with(contacts=contacts)
    fuzzy_match_condition = " AND ".join(
        f"""coalesce(starts_with(a.{column}, b.{column}) OR starts_with(b.{column}, a.{column})
        OR levenshtein(a.{column}, b.{column}) = 1, true)"""
        for column in ("first_name", "last_name")
    )
    expected_pdf = run_reference_sql(
        data_dir,
        f"""SELECT a.contact_id AS a, b.contact_id AS b FROM contacts a, contacts b
        WHERE a.contact_id < b.contact_id AND {fuzzy_match_condition}""",
    )
    assert len(expected_pdf) > 1000
    assert set(
        zip(expected_pdf.a, expected_pdf.b, strict=True)
    ) <= collect_scored_pairs(spark, data_dir)


def test_matching_scores_all_duplicates_of_renamed_contact(spark, feeds_with):
    contact = SyntheticContactGenerator(5).person("a")
    ids = [f"a{n:02}" for n in range(60)]
    contacts = [
        {**contact, "contact_id": key, "last_name": ("Smith", "Miller")[n % 2]}
        for n, key in enumerate(ids)
    ]
    assert collect_scored_pairs(spark, feeds_with(contacts=contacts)) == set(
        combinations(ids, 2)
    )


def test_matching_agrees_with_reviewed_pairs(spark):
    data_dir = get_sample_feeds_dir("sf0.01")
    reviews_pdf = run_reference_sql(
        data_dir,
        """SELECT least(contact_id_a, contact_id_b) AS a, greatest(contact_id_a, contact_id_b) AS b,
        same_person FROM match_reviews WHERE same_person IS NOT NULL""",
    )
    scored_pdf = (
        learned_contact_matching(spark, data_dir).toDF("a", "b", "chance").toPandas()
    )
    reviews_pdf = reviews_pdf.merge(scored_pdf, how="left")
    is_match = reviews_pdf.chance >= 0.5
    assert (
        reviews_pdf.same_person[is_match].mean() > 0.9
        and is_match[reviews_pdf.same_person].mean() > 0.8
    )


def test_matching_scores_each_pair_once_on_edge_case_data(spark, awkward_dir):
    scored_pairs = collect_sorted_rows(learned_contact_matching(spark, awkward_dir))
    assert 0 < len(scored_pairs) == len({row[:2] for row in scored_pairs})
    assert all(a < b and 0 <= probability <= 1 for a, b, probability in scored_pairs)
