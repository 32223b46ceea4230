"""Test Parquet and database targets. All rows and credentials are synthetic."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from civicroster.sources import scratch
from civicroster.sources.database import Database
from civicroster.sources.feeds import Feeds
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.save_modes import TableExistsError
from civicroster.tables import PLACES, TECHSTACKS
from tests.builders import with_failing_partition, make_df, utc
from tests.compare import collect_sorted_rows
from tests.session import get_physical_plan


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


@pytest.fixture(params=["warehouse", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def uses(spark, *tech_ids):
    return make_df(spark, "tech_id bigint", [(tech_id,) for tech_id in tech_ids])


def read_stored_ids(target) -> list[int]:
    return [row[0] for row in collect_sorted_rows(target.read(TECHSTACKS))]


def test_save_modes(spark, target):
    assert target.write(TECHSTACKS, uses(spark, 1), "error")
    assert target.write(TECHSTACKS, uses(spark, 1, 2))
    assert not target.write(TECHSTACKS, uses(spark, 3), "ignore")
    with pytest.raises(TableExistsError):
        target.write(TECHSTACKS, uses(spark, 4), "error")
    with pytest.raises(ValueError, match="save mode"):
        target.write(TECHSTACKS, uses(spark, 5), "merge")
    assert read_stored_ids(target) == [1, 1, 2]
    assert target.write(TECHSTACKS, uses(spark, 6), "overwrite")
    assert read_stored_ids(target) == [6]


def test_write_resolves_columns_by_name(spark, target):
    initial_df = make_df(
        spark, "created_at timestamp, tech_id int", [(utc("2024-03-10T10:30"), 1)]
    )
    target.write(TECHSTACKS, initial_df.withColumn("name", F.lit("A")))
    target.write(TECHSTACKS, uses(spark, 2))
    with pytest.raises(ValueError, match="colour"):
        target.write(TECHSTACKS, make_df(spark, "colour string", [("red",)]))
    assert collect_sorted_rows(target.read(TECHSTACKS)) == [
        (1, "A", None, None, datetime(2024, 3, 10, 10, 30)),
        (2, None, None, None, None),
    ]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, target, mode):
    target.write(TECHSTACKS, uses(spark, 1))
    with pytest.raises(Exception, match="made-up failure"):
        target.write(TECHSTACKS, with_failing_partition(uses(spark, 2, 3)), mode)
    assert read_stored_ids(target) == [1]


def test_named_batch_append_is_idempotent(spark, warehouse):
    table = warehouse.table_of(TECHSTACKS)
    assert table.append(uses(spark, 1), "May 1/[a]*")
    assert not table.append(uses(spark, 1), "May 1/[a]*")
    assert table.append(uses(spark, 2), "0")
    assert read_stored_ids(warehouse) == [1, 2]
    assert table.read(["May 1/[a]*"]).count() == 1


def test_table_read_uses_predicate_pushdown_and_column_pruning(spark, warehouse):
    warehouse.write(TECHSTACKS, uses(spark, 1))
    plan = get_physical_plan(
        warehouse.read(TECHSTACKS).filter("name = 'Accela'").select("place_id")
    )
    assert "EqualTo(name,Accela)" in plan
    assert "struct<name:string,place_id:string>" in plan


def test_compaction_preserves_merge_results(spark, warehouse):
    sums = KeyedTable.of_sums(warehouse.table("sums", "key string, n bigint"), ["key"])
    change_batches = [
        [("a", 1), ("a", 1), ("b", 1)],
        [("b", -1), ("c", 5)],
        [("a", 3)],
        [("d", 1)],
    ]
    for batch_index, rows in enumerate(change_batches):
        for _ in range(2):
            sums.merge(
                make_df(spark, "key string, n bigint", rows), f"change-{batch_index}"
            )
    assert collect_sorted_rows(sums.read()) == [("a", 5), ("c", 5), ("d", 1)]
    assert len(sums.table.batches()) < len(change_batches)

    sums.merge(make_df(spark, "key string, n bigint", [("a", -5), ("d", 1)]))
    sums.compact()
    assert collect_sorted_rows(sums.table.read()) == [("c", 5), ("d", 2)]


@pytest.mark.parametrize("merges", [8, pytest.param(70, marks=pytest.mark.exhaustive)])
def test_small_merges_preserve_base_files_and_lookups_push_down_filters(
    spark, warehouse, merges
):
    sums = KeyedTable.of_sums(warehouse.table("sums", "id bigint, n bigint"), ["id"])
    sums.merge(spark.range(50_000).withColumn("n", F.lit(1)))
    base_files = set(sums.read().inputFiles())
    for merge_index in range(merges):
        sums.merge(make_df(spark, "id bigint, n bigint", [(merge_index % 2, 1)]))
    current_files = set(sums.read().inputFiles())
    assert (
        base_files < current_files
        and len(current_files - base_files) <= 6
        and sums.merge_count() == merges + 1
    )

    result_df = sums.lookup(make_df(spark, "id int", [(1,), (7,), (-1,)]))
    assert collect_sorted_rows(result_df) == [(1, 1 + merges // 2), (7, 1)]
    assert "PushedFilters: [Or(IsNull(_part),In(_part" in get_physical_plan(result_df)


@pytest.mark.parametrize("table", [PLACES, TECHSTACKS], ids=lambda table: table.name)
def test_jdbc_round_trip_preserves_values_across_partition_counts(
    spark, awkward_dir, database, table
):
    source_df = Feeds(spark, awkward_dir).read(table)
    database.write(table, source_df)
    for num_partitions in (1, 2, 7):
        result_df = database.read(table, num_partitions)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)
        assert num_partitions / 2 < result_df.rdd.getNumPartitions() <= num_partitions


def test_jdbc_write_deduplicates_rows_from_retried_task(spark, database, monkeypatch):
    original_write = DataFrameWriter.jdbc

    def write_with_simulated_retry(writer, url, table, mode, options):
        original_write(writer, url, table, mode, options)
        if mode == "append":
            monkeypatch.undo()
            original_write(writer, url, table, mode, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    database.write(TECHSTACKS, uses(spark, 1, 2))
    assert read_stored_ids(database) == [1, 2]


def test_constraint_violation_rolls_back_entire_write(spark, database):
    database.write(TECHSTACKS, uses(spark, 1))
    database.execute('CREATE UNIQUE INDEX ids ON techstacks ("tech_id")')
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.write(TECHSTACKS, uses(spark, 2, 3, 3), "overwrite")
    assert read_stored_ids(database) == [1]


def test_multi_table_commit_is_atomic(spark, database):
    database.write(TECHSTACKS, uses(spark, 1))
    database.execute('CREATE UNIQUE INDEX ids ON techstacks ("tech_id")')
    places_df = make_df(spark, "place_id string", [("P1",)])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.commit({PLACES: places_df, TECHSTACKS: uses(spark, 1)})
    assert not database.has_table(PLACES.name)


def test_database_repr_omits_credentials(spark):
    database = Database(spark, "jdbc:none:db?password=made-up-1", "loader", "made-up-2")
    assert "made-up" not in repr(database)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
