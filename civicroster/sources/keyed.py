"""Tables that merge rows by key, at a cost that scales with the size of the change."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.operators.frames import conform_to_schema, union_all
from civicroster.operators.joins import skew_join
from civicroster.operators.merging import sum_per_key
from civicroster.sources.versioned import Table, current_version

# A layer's batch name encodes the sequence number and name of the merge that wrote it.
_MERGED_LAYER_PATTERN = re.compile(r"merged-(\d+)-(.*)", re.DOTALL)


class KeyedTable:
    """A merge-on-read table: a base table plus the changes merged since its last rewrite.

    ``combine`` reduces rows by key, for example to the latest row or the sum. It must be
    associative and commutative, so that the result does not depend on row batching or order.

    Changes are stored in delta layers, each in the ``_changes`` directory of the previous layer.
    A merge adds a layer without reading existing ones. A layer is compacted with the later layers
    only when their total size exceeds ``MAX_CHANGED_SHARE`` of its own. This keeps the layer count
    low and rewrites each row a logarithmic number of times. Rows are clustered by ``part``, a
    low-cardinality bucket derived from the key, so lookups can skip unrelated Parquet data.
    """

    PARTS = 4096
    MAX_CHANGED_SHARE = 0.5

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
    ):
        self.table = table
        self.key = list(key)
        self.combine = combine
        self._part = (
            F.pmod(F.xxhash64(*key), F.lit(self.PARTS)) if part is None else part
        )

    @classmethod
    def of_sums(cls, table: Table, key: Sequence[str]) -> "KeyedTable":
        """Create a counter table that sums merged increments by key."""
        return cls(table, key, lambda df: sum_per_key(df, key))

    def merge_count(self) -> int:
        """Return the number of merges applied to the table."""
        return max(_parse_merge_names(self._layers()), default=0)

    def has_merged(self, batch: str | None) -> bool:
        """Return whether the batch is recorded as merged. Only the latest is always retained."""
        return batch in _parse_merge_names(self._layers()).values()

    def read(self) -> DataFrame:
        """Return the merged rows, applying ``combine`` only to changed keys."""
        base, *delta_layers = self._layers()
        if len(delta_layers) < 2:
            return self.table.read()
        changes = union_all(layer.read() for layer in delta_layers[:-1]).drop("_part")
        affected_df = self._rows_of([base], changes).unionByName(changes)
        unchanged_df = skew_join(
            self.table.read(), changes.select(self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(self.combine(affected_df)).select(
            self.table.schema.names
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the merged rows for the given keys, reading only their buckets."""
        return self.combine(self._rows_of(self._layers(), keys_df)).select(
            self.table.schema.names
        )

    def merge(self, df: DataFrame, batch: str | None = None) -> None:
        """Merge rows into the table. Replaying the latest named batch is a no-op.

        The first merge into a table populated by a load rewrites the whole table in merged form.
        """
        layers = self._layers()
        merges = _parse_merge_names(layers)
        if batch in merges.values():
            return
        sizes, depth = [layer.size_in_bytes() for layer in layers[:-1]], 0
        while merges and depth < len(sizes):
            if sum(sizes[depth + 1 :]) > self.MAX_CHANGED_SHARE * sizes[depth]:
                break
            depth += 1
        layer_dfs = (layer.read().drop("_part") for layer in layers[depth:-1])
        merged_df = self.combine(
            union_all([conform_to_schema(df, self.table.schema), *layer_dfs])
        )
        self._write(layers[depth], merged_df, max(merges, default=0) + 1, batch or "")

    def compact(self) -> None:
        """Compact all delta layers into the base table, for readers that open files directly."""
        layers = self._layers()
        if len(layers) > 2:
            self._write(
                layers[0], self.read(), *max(_parse_merge_names(layers).items())
            )

    def _layers(self) -> list[Table]:
        """Return the base table, its delta layers (oldest first) and the next, unwritten layer."""
        schema = self.table.schema[:].add("_part", "long")
        layers = [Table(self.table.folder, schema)]
        while layers[-1].exists():
            layers.append(
                Table(current_version(layers[-1].folder) / "_changes", schema)
            )
        return layers

    def _write(
        self, layer: Table, df: DataFrame, merge_number: int, batch: str
    ) -> None:
        bucketed_df = conform_to_schema(df, self.table.schema).withColumn(
            "_part", self._part
        )
        sorted_df = bucketed_df.hint("rebalance", "_part").sortWithinPartitions("_part")
        layer.replace(sorted_df, f"merged-{merge_number}-{batch}")

    def _rows_of(self, layers: Sequence[Table], keys_df: DataFrame) -> DataFrame:
        """Return stored rows by key. Rows appended by a load have no bucket and are all scanned."""
        keys_df = conform_to_schema(keys_df.select(self.key), self.table.schema).select(
            self.key
        )
        buckets = keys_df.agg(
            F.array_join(F.collect_set(self._part.cast("string")), ", ")
        ).first()[0]
        bucket_filter = f"_part IS NULL OR _part IN ({buckets or 'NULL'})"
        df = (
            union_all(layer.read() for layer in layers)
            .filter(bucket_filter)
            .drop("_part")
        )
        return skew_join(df, keys_df.distinct(), self.key, "left_semi")


def _parse_merge_names(layers: Sequence[Table]) -> dict[int, str]:
    """Map sequence number to name for the merges that wrote the layers."""
    matches = (
        _MERGED_LAYER_PATTERN.fullmatch(batch)
        for layer in layers
        for batch in layer.batches("merged-")
    )
    return {int(match[1]): match[2] for match in matches if match}
