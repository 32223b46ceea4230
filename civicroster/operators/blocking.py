"""Generates candidate pairs for record linkage, avoiding all-pairs joins in oversized blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from civicroster.operators.frames import not_null, union_all
from civicroster.operators.joins import salted_join, skew_join
from civicroster.operators.sieve import possible_matches, find_duplicate_values
from civicroster.sources.scratch import materialize, materialize_with_count

# Measured in distinct names, so many records for one person do not make a block oversized.
MAX_SMALL_BLOCK_SIZE = 24


def generate_candidate_pairs(
    members: DataFrame,
    records: DataFrame,
    secondary_keys: Sequence[str],
    fuzzy_keys: Sequence[str],
) -> DataFrame:
    """Return the distinct candidate pairs of ``record`` values, with ``left < right``.

    ``members`` has one row per ``block`` and ``record``, with the ``first`` and ``last`` name.
    Small blocks produce all pairs. In a block of any size, two members are paired if each name is
    an exact match, a prefix match, one edit apart or missing.

    For the remaining pairs, an oversized block is split on each of ``secondary_keys`` (columns of
    ``records``), and its sub-blocks are split on later keys until they are small. Each array
    element counts as a key, and ``fuzzy_keys`` also group prefixes and misspellings together. Two
    members are therefore left unpaired only if a name is a clear mismatch and all the keys they
    share still define an oversized block.
    """
    # Most blocks are singletons, for which only the hash is shuffled.
    candidates = possible_matches(members, find_duplicate_values(members, "block"))
    name_hash = F.xxhash64("first", "last").alias("name")
    root_blocks = materialize(
        candidates.select("record", "block", name_hash), "members"
    )
    root_blocks = root_blocks.withColumns(
        {"last_key": F.lit(-1), "parent_size": F.lit(0).cast("long")}
    )
    small, oversized = _split_by_block_size(root_blocks)
    small_block_dfs, pair_dfs = [small], []
    if oversized is not None:
        candidate_records = possible_matches(records, oversized.select("record"))
        oversized_records = materialize(
            skew_join(oversized, candidate_records, "record"), "crowds"
        )
        pair_dfs.append(_similar_name_pairs(oversized_records))
        keys = union_all(
            _blocking_keys(oversized_records, key, key in fuzzy_keys).withColumn(
                "pos", F.lit(pos)
            )
            for pos, key in enumerate(secondary_keys)
        )
        keys = materialize(
            _discriminating_keys(materialize(keys.distinct(), "keys")), "dividing"
        )
        oversized = oversized.withColumn("crowd", F.col("block"))
        while oversized is not None:
            small, oversized = _split_by_block_size(_build_sub_blocks(oversized, keys))
            small_block_dfs.append(small)
    small = union_all(df.select("block", "record") for df in small_block_dfs)
    return union_all([*pair_dfs, _join_pairs(small, small, ["block"])]).distinct()


def _split_by_block_size(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of small blocks and of oversized blocks (None if there are none)."""
    blocks = (
        members.groupBy("block", "last_key", "parent_size")
        .agg(
            F.count("*").alias("size"),
            F.count_distinct("name").alias("names"),
            F.bit_xor(F.xxhash64("record")).alias("membership"),
        )
        .filter("size > 1 AND size != parent_size")
        # Deduplicate blocks with identical members, keeping the one with the most keys remaining.
        .groupBy("membership", "size", "names")
        .agg(F.min(F.struct("last_key", "block"))["block"].alias("block"))
        .drop("membership")
    )
    is_oversized = F.col("names") > MAX_SMALL_BLOCK_SIZE
    with_sizes = skew_join(members, blocks, "block")
    with_sizes, oversized_count = materialize_with_count(
        with_sizes, "blocks", is_oversized
    )
    return with_sizes.filter(~is_oversized), (
        with_sizes.filter(is_oversized) if oversized_count else None
    )


def _discriminating_keys(keys: DataFrame) -> DataFrame:
    """Keep the keys that yield a distinct split of an oversized block (``crowd``) or its sub-blocks.

    A key held by only one member, or by all, gives no useful split. Keys of the same column that
    cover identical members, such as the variants of one rare name, are deduplicated.
    """
    split_keys = (
        keys.groupBy("crowd", "size", "pos", "key")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("record")).alias("membership"),
        )
        .filter("holders > 1 AND holders < size")
        .groupBy("crowd", "pos", "holders", "membership")
        .agg(F.min("key").alias("key"))
    )
    return skew_join(
        keys.drop("size"), split_keys, ["crowd", "pos", "key"], "left_semi"
    )


def _build_sub_blocks(oversized: DataFrame, keys: DataFrame) -> DataFrame:
    remaining_keys = skew_join(oversized, keys, ["crowd", "record"]).filter(
        "pos > last_key"
    )
    return remaining_keys.select(
        "crowd",
        "record",
        F.xxhash64("block", "pos", "key").alias("block"),
        "name",
        F.col("pos").alias("last_key"),
        F.col("size").alias("parent_size"),
    )


def _blocking_keys(members: DataFrame, column: str, is_fuzzy: bool) -> DataFrame:
    """Return a row per block member and ``key``. Members that match on ``column`` share a key."""
    is_array = isinstance(members.schema[column].dataType, ArrayType)
    element = F.explode(column) if is_array else F.col(column)
    member_cols = ("crowd", "size", "record")
    members = members.withColumnRenamed("block", "crowd")
    values = not_null(members.select(*member_cols, element.alias("value")))
    value = F.col("value")
    exact_keys = values.select(*member_cols, F.xxhash64(value).alias("key"))
    if not is_fuzzy:
        return exact_keys
    deletion_keys = values.select(
        *member_cols, F.explode(_deletion_hashes(value)).alias("key")
    )
    prefixes = values.select(
        *member_cols, F.explode(_prefix_hashes(value)).alias("key")
    )
    prefix_keys = skew_join(
        prefixes, exact_keys.select("key").distinct(), "key", "left_semi"
    )
    return union_all(
        keys.select(*member_cols, F.xxhash64(F.lit(key_type), "key").alias("key"))
        for key_type, keys in enumerate((exact_keys, deletion_keys, prefix_keys))
    )


def _similar_name_pairs(members: DataFrame) -> DataFrame:
    """Return all pairs within a block whose first and last names both fuzzy-match.

    One side is expanded to all similar first names and the other to all similar last names, which
    allows an equi-join. A missing name becomes the empty string, a prefix of every name.
    """
    names = members.select("block", "record", "first", "last").fillna(
        "", ["first", "last"]
    )

    def expand_variants(name_col: str) -> DataFrame:
        spellings = names.withColumnRenamed(name_col, "spelling")
        variants = materialize(
            _match_spellings(spellings.select("block", "spelling").distinct()),
            "spellings",
        )
        expanded = salted_join(spellings, variants, ["block", "spelling"]).drop(
            "spelling"
        )
        return materialize(expanded.withColumnRenamed("other", name_col), "respelt")

    return _join_pairs(
        expand_variants("first"), expand_variants("last"), ["block", "first", "last"]
    )


def _match_spellings(spellings: DataFrame) -> DataFrame:
    """Pair each ``spelling`` with every exact, prefix or one-edit match (``other``) in its block."""
    spelling = F.col("spelling")
    other = F.col("other")
    probe_keys = spellings.withColumn(
        "key",
        F.explode(F.array_union(_deletion_hashes(spelling), _prefix_hashes(spelling))),
    )
    index_keys = spellings.select(
        "block",
        spelling.alias("other"),
        F.explode(_deletion_hashes(spelling)).alias("key"),
    )
    matches = skew_join(probe_keys, index_keys, ["block", "key"]).filter(
        spelling.startswith(other) | (F.levenshtein(spelling, other, 1) == 1)
    )
    symmetric_pairs = (
        F.struct(a.alias("spelling"), b.alias("other"))
        for a, b in ((spelling, other), (other, spelling))
    )
    return matches.select("block", F.inline(F.array(*symmetric_pairs))).distinct()


def _deletion_hashes(text: Column) -> Column:
    """Hash each variant with at most one character deleted. Strings one edit apart share a hash."""
    return F.transform(
        F.sequence(F.lit(0), F.length(text)),
        lambda pos: F.xxhash64(F.concat(F.left(text, pos), F.substr(text, pos + 2))),
    )


def _prefix_hashes(text: Column) -> Column:
    """Hash every prefix of ``text``, from the empty string to the full string."""
    lengths = F.sequence(F.lit(0), F.length(text))
    return F.transform(lengths, lambda length: F.xxhash64(F.left(text, length)))


def _join_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    joined = salted_join(
        left.select(*on, F.col("record").alias("left")),
        right.select(*on, F.col("record").alias("right")),
        on,
    )
    return joined.filter(F.col("left") < F.col("right")).select("left", "right")
