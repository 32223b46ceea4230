"""A materialized title search, refreshed incrementally from batches of contact updates."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import contains_keyword
from civicroster.operators.entities import filter_with_place_id, place_ids
from civicroster.operators.frames import cached, not_null
from civicroster.operators.merging import highest_ranked, sum_per_key
from civicroster.plans.defaults import TITLE_KEYWORD
from civicroster.sources.feeds import Feeds
from civicroster.sources.folders import Folder
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.warehouse import Warehouse

# A row's rank is its update time in microseconds. These sentinels sort below any real timestamp.
_INITIAL_RANK = -(2**63)
_UNDATED_RANK = _INITIAL_RANK + 1


class StoredTitleSearch:
    """Incrementally maintained per-entity counts of contacts whose title contains a keyword.

    The ``posts`` table holds each contact's *positions*: the rank of its current rows and the
    places where the title matches, or a null place if there is no match. A batch of updates is
    compared only with the stored positions of the contacts in that batch.
    """

    def __init__(
        self, warehouse: Warehouse, places: DataFrame, keyword: str = TITLE_KEYWORD
    ):
        self._keyword = keyword
        self._known_places = place_ids(places)
        prefix = f"title_searches/keyword-{quote(keyword.lower(), safe='')}"
        self._counts = KeyedTable.of_sums(
            warehouse.table(f"{prefix}/counts", "place_id string, matches bigint"),
            ["place_id"],
        )
        self._posts = KeyedTable(
            warehouse.table(
                f"{prefix}/posts", "contact_id string, rank bigint, place_id string"
            ),
            ["contact_id"],
            _get_latest_positions,
        )
        self._movements = warehouse.table(
            f"{prefix}/movements",
            "place_id string, matches_before bigint, matches_after bigint",
        )

    def read(self) -> DataFrame:
        """Return the match count of each entity with at least one match."""
        return self._counts.read()

    def start_from(self, contacts: DataFrame) -> None:
        """Run the initial full load, skipping tables that already exist."""
        if not self._posts.table.exists():
            positions = self._as_posts(
                contacts.withColumn("rank", F.lit(_INITIAL_RANK))
            )
            self._posts.merge(filter_with_place_id(positions))
        if not self._counts.table.exists():
            self._counts.merge(
                self._tally(_compute_match_deltas(self._posts.read(), 1))
            )

    def refresh(self, updates: DataFrame, batch_id: str) -> DataFrame:
        """Apply a batch of cleaned contact updates and return the entities whose counts changed.

        Idempotent per ``batch_id``. A partially failed refresh can be retried with the same id.
        """
        if not self._applied_mark(batch_id).exists():
            rank = F.coalesce(F.unix_micros("updated_at"), F.lit(_UNDATED_RANK))
            incoming_df = self._as_posts(updates.withColumn("rank", rank)).distinct()
            with cached(incoming_df), cached(
                self._posts.lookup(incoming_df)
            ) as existing_df:
                self._apply(existing_df, incoming_df, batch_id)
            self._applied_mark(batch_id).create()

        change_type = (
            F.when(F.col("matches_before") == 0, "entered")
            .when(F.col("matches_after") == 0, "left")
            .otherwise("stayed")
        )
        return self._movements.read([batch_id]).withColumn("movement", change_type)

    def _apply(
        self, existing_df: DataFrame, incoming_df: DataFrame, batch_id: str
    ) -> None:
        """Write the batch's change log, then merge the batch into the counts and positions.

        The change log is written first because it depends on the pre-merge state of both tables.
        """
        merged_df = _get_latest_positions(existing_df.unionByName(incoming_df))
        deltas = self._tally(
            _compute_match_deltas(merged_df, 1).union(
                _compute_match_deltas(existing_df, -1)
            )
        )
        changes = (
            deltas.join(
                self.read().toDF("place_id", "matches_before"), "place_id", "left"
            )
            .fillna(0)
            .withColumn("matches_after", F.col("matches_before") + F.col("matches"))
        )
        self._movements.append(changes.drop("matches"), batch_id)

        delta = (F.col("matches_after") - F.col("matches_before")).alias("matches")
        self._counts.merge(
            self._movements.read([batch_id]).select("place_id", delta), batch_id
        )
        self._posts.merge(incoming_df, batch_id)

    def _applied_mark(self, batch_id: str) -> Folder:
        return self._movements.batch_folder(batch_id) / "_APPLIED"

    def _as_posts(self, contacts: DataFrame) -> DataFrame:
        matched_place = F.when(
            contains_keyword(F.col("title"), self._keyword), F.col("place_id")
        )
        positions = contacts.select(
            "contact_id", "rank", matched_place.alias("place_id")
        )
        return not_null(positions, "contact_id")

    def _tally(self, deltas: DataFrame) -> DataFrame:
        return sum_per_key(deltas, ["place_id"]).join(
            self._known_places, "place_id", "left_semi"
        )


def _compute_match_deltas(posts: DataFrame, sign: int) -> DataFrame:
    """Convert deduplicated positions into signed ``matches`` deltas for their places."""
    return filter_with_place_id(posts).select("place_id", F.lit(sign).alias("matches"))


def _get_latest_positions(posts: DataFrame) -> DataFrame:
    """Return each contact's highest-ranked positions, keeping all ties on update time."""
    return highest_ranked(posts, "contact_id", "rank")


def refresh_title_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = TITLE_KEYWORD,
    target: str | None = None,
    delivery: str = "contact_updates",
) -> DataFrame:
    """Refresh a materialized title search and return the entities whose match counts changed.

    ``delivery`` is the batch id. Use a unique one for each batch, as an id is applied only once.
    """
    feeds = Feeds(spark, data_dir)
    search = StoredTitleSearch(Warehouse(spark, target), feeds.places, keyword)
    search.start_from(feeds.contacts)
    return search.refresh(feeds.contact_updates, delivery)
