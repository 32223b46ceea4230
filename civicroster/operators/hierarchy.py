"""Resolves parent-child hierarchies of any depth, including those that contain cycles.

Traversal uses pointer doubling: each iteration joins a node's path to the path that starts at its
endpoint. A depth of d takes about log2(d) iterations, only unresolved paths are extended, and the
transitive closure is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.operators.frames import not_null, union_all
from civicroster.operators.joins import skew_join
from civicroster.sources.scratch import materialize, materialize_with_count


class Hierarchy:
    """A hierarchy built from ``links``: one row per ``node`` with its ``parent``, null for a root.

    Every parent must itself be a node. A path has the columns ``node``, ``top`` (its endpoint),
    ``hops``, ``least`` (its minimum node, excluding the start) and ``end``, which is null until the
    path is resolved and then ``root`` or, for a cycle, ``ring``.
    """

    def __init__(self, links: DataFrame):
        is_root = F.col("parent").isNull()
        paths = links.select(
            "node",
            F.coalesce("parent", "node").alias("top"),
            (~is_root).cast("long").alias("hops"),
            F.col("parent").alias("least"),
            F.when(is_root, "root").alias("end"),
        )
        self._steps: list[DataFrame] = []
        while True:
            paths, unresolved_count = materialize_with_count(
                paths, "paths", F.col("end").isNull()
            )
            self._steps.append(paths)
            if not unresolved_count:
                break
            paths = self._doubled(paths.filter(F.col("end").isNull()))

    def _finished(self) -> DataFrame:
        return not_null(union_all(self._steps), "end")

    def _doubled(self, paths: DataFrame) -> DataFrame:
        next_paths = paths.union(self._finished()).select(
            F.col("node").alias("top"),
            F.struct("top", "hops", "least", "end").alias("onward"),
        )
        # If both halves have the same minimum node, it was visited twice, so the path has a cycle.
        has_cycle = F.col("least") == F.col("onward.least")
        reaches_cycle = F.col("onward.end") == "ring"
        min_node = F.when(reaches_cycle, F.col("onward.least")).otherwise(
            F.least("least", "onward.least")
        )
        return skew_join(paths, next_paths, "top").select(
            "node",
            "onward.top",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            min_node.alias("least"),
            F.coalesce("onward.end", F.when(has_cycle, "ring")).alias("end"),
        )

    def parents(self) -> DataFrame:
        """Return each ``node`` with its ``parent``."""
        return self._steps[0].select("node", F.col("least").alias("parent"))

    def roots(self) -> DataFrame:
        """Return each ``node`` with its ``root`` and ``depth``, both null if it reaches no root."""
        has_root = F.col("end") == "root"
        return self._finished().select(
            "node",
            F.when(has_root, F.col("top")).alias("root"),
            F.when(has_root, F.col("hops")).cast("int").alias("depth"),
        )

    def ring_bound(self) -> DataFrame:
        """Return each ``node`` in or below a cycle, with the cycle's minimum node as ``ring``."""
        paths = self._finished().filter(F.col("end") == "ring")
        return paths.select("node", F.col("least").alias("ring"))

    def ring_members(self) -> DataFrame:
        """Return each ``node`` that is part of a cycle, with the cycle's id as ``ring``.

        A path that has visited a cycle's minimum node ends in that cycle. Once paths are as long as
        the cycle, every member is the endpoint of some member's path.
        """
        endpoints = union_all(self._steps).select("top", "least").toDF("node", "ring")
        cycles = self.ring_bound().select("ring").distinct()
        return (
            skew_join(endpoints, cycles, "ring", "left_semi")
            .select("node", "ring")
            .distinct()
        )

    def subtree_sums(self, facts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Roll up facts over each node and its descendants. Members of a cycle share their totals.

        ``facts`` has a ``node``, the ``by`` columns and measures. Before iteration k, a node's total
        covers descendants fewer than 2^k hops away. The paths still unresolved after iteration k
        are 2^k hops long, so propagating the facts along them doubles the depth covered.
        """
        measures = [name for name in facts.columns if name not in ("node", *by)]

        def sum_measures(df: DataFrame, key: str) -> DataFrame:
            return df.groupBy(key, *by).agg(
                *(F.sum(name).alias(name) for name in measures)
            )

        partial_sums = [materialize(facts, "facts")]
        for paths in self._steps[:-1]:
            ancestors = paths.filter(F.col("end").isNull()).select("node", "top")
            propagated = sum_measures(
                skew_join(union_all(partial_sums), ancestors, "node"), "top"
            )
            partial_sums.append(
                materialize(propagated.withColumnRenamed("top", "node"), "sums")
            )

        cycle_members = materialize(self.ring_members(), "rings")
        cycle_sums = sum_measures(
            skew_join(partial_sums[0], self.ring_bound(), "node"), "ring"
        )
        tree_sums = skew_join(
            sum_measures(union_all(partial_sums), "node"),
            cycle_members,
            "node",
            "left_anti",
        )
        return tree_sums.unionByName(
            skew_join(cycle_members, cycle_sums, "ring").drop("ring")
        )
