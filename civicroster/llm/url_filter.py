"""Allows or blocks URLs using host rules and a potentially very large URL blocklist.

A blocked Bloom filter of the blocklist (Putze, Sanders and Singler, 2007) rules out most URLs
map-side. Only possible matches are shuffled to an exact hash join, which removes false positives.
"""

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.llm.frames import empty_if_null, materialize, flatten_struct
from civicroster.operators.frames import computed_once

ALLOW, BLOCK = "allow", "block"

# A block is one cache line: a key sets one bit in each of its eight 64-bit words.
_WORDS_PER_BLOCK = 8
BITS_PER_URL = 16
# Caps the broadcast bitset at 64 MB. An overfull filter only sends more URLs to the exact join.
MAX_BLOCKS = 1 << 20

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(?:$|utm_|(?:fbclid|gclid|msclkid)=)"


class HostRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default ports, trailing slashes, tracking parameters
    and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?$", ""
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    canonical_params = F.sort_array(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAMETER))
    )
    normalized_url = F.concat(
        F.nullif(host, F.lit("")), path, F.lit("?"), F.array_join(canonical_params, "&")
    )
    return F.rtrim(normalized_url, F.lit("?"))


class BlockedBloomFilter:
    """A Bloom filter over the ``key`` column, stored as one row per non-empty block."""

    def __init__(self, keys: DataFrame, bits_per_key: float = BITS_PER_URL):
        self.block_count = min(
            int(keys.count() * bits_per_key) // (64 * _WORDS_PER_BLOCK) + 1, MAX_BLOCKS
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            for bit in self._bits()
        )
        words = F.array(*map(F.bit_or, masks)).alias("words")
        self.blocks = materialize(
            keys.groupBy(self._block().alias("block")).agg(words), "bloom"
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible``: true for every ``key`` in the filter and for a few false positives."""
        bit_checks = (
            F.getbit(F.col("words")[i], bit) == 1 for i, bit in enumerate(self._bits())
        )
        might_contain = F.col("key").isNotNull() & F.coalesce(
            reduce(and_, bit_checks), F.lit(False)
        )
        joined = df.withColumn("block", self._block()).join(
            F.broadcast(self.blocks), "block", "left"
        )
        return joined.withColumn("possible", might_contain).drop("block", "words")

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.block_count))

    @staticmethod
    def _bits() -> list[Column]:
        bit_hash = F.xxhash64(F.lit("bits"), "key")
        return [
            F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_WORDS_PER_BLOCK)
        ]


def with_url_verdict(
    df: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[HostRule] = (),
    output_col: str = "url_verdict",
    bits_per_url: float = BITS_PER_URL,
) -> DataFrame:
    """Add or replace ``output_col`` with a struct holding the allow or block verdict for ``url``.

    Its fields are ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` (whether ``blocklist``
    has a ``url`` with the same canonical form). The longest matching rule applies, and block rules
    win ties. If no rule matches, listed URLs are blocked and all others are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed and is allowed;
    such blocklist entries are ignored. Duplicate input rows are preserved, duplicate blocklist
    entries have no effect, and either DataFrame may be empty. All other columns pass through.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    key = computed_once(canonical_url(F.col("url"))).alias("key")
    blocklist_keys = (
        blocklist.select(empty_if_null("url")).select(key).filter("key IS NOT NULL")
    )
    blocklist_keys = materialize(blocklist_keys.distinct(), "blocklist")
    keyed = df.select(F.struct("*").alias("row"), empty_if_null("url")).select("*", key)
    probed = BlockedBloomFilter(blocklist_keys, bits_per_url).probe(keyed)

    exact_lookup = blocklist_keys.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    checked = (
        probed.filter("possible")
        .join(exact_lookup, "key", "left")
        .unionByName(probed.filter("NOT possible"), allowMissingColumns=True)
        .fillna({"listed": False})
        .withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn(
            "fitting", _longest_matching_rule(F.col("host"), F.col("path"), rules)
        )
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    result = F.struct(
        "host", "path", "fitting.rule", verdict.alias("verdict"), "listed"
    )
    return flatten_struct(checked, "row", {output_col: result})


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[HostRule]
) -> Column:
    def match_rule(rule: HostRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(is_match, result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)
