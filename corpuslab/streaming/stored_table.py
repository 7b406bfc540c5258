"""A versioned Parquet table with exactly-once micro-batch writes."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.frames import literal_frame, stack
from corpuslab.operators.lookup import lookup_join
from corpuslab.sources import files, versions

# The (folder name, batch count) of each part.
type Parts = list[tuple[str, int]]


@dataclass(frozen=True)
class _Manifest:
    """The last committed batch ID and the parts of one table version."""

    batch_id: int
    parts: Parts


class VersionedTable:
    """A table that publishes one version per batch. Writes are idempotent when Spark replays a batch after a restart.

    ``merge`` reduces rows with the same key to one and must not depend on row order. Each batch writes only its
    own rows, compacted with the most recent parts of equal or smaller size. After B batches the table has about
    log2(B) parts, and each row has been rewritten about log2(B) times rather than B times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge or (lambda rows: rows)
        self._written_here: set[str] = set()

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the last one ``before`` a batch, optionally filtered to ``matching`` keys."""
        return self._merged(
            [name for name, _ in self._contents(before).parts], matching=matching
        )

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Merge a batch into the table unless it is already committed. ``rows`` must have unique keys."""
        manifest = self._contents()
        if manifest.batch_id >= batch_id:
            return
        retained_parts = list(manifest.parts)
        parts_to_compact = []
        n_batches = 1
        while retained_parts and retained_parts[-1][1] <= n_batches:
            name, part_batches = retained_parts.pop()
            parts_to_compact.append(name)
            n_batches += part_batches
        merged_df = (
            self._merge(stack([self._scan(parts_to_compact), rows]))
            if parts_to_compact
            else rows
        )
        self._publish(batch_id, merged_df, n_batches, retained_parts, manifest)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` is always evaluated, which a stateful stream needs to commit its state."""
        self._publish(batch_id, rows, 1, [], self._contents(before=batch_id))

    def _contents(self, before: int | None = None) -> _Manifest:
        for folder in versions.published_versions(self._spark, self._path):
            manifest = _Manifest(**versions.read_version_metadata(self._spark, folder))
            if before is None or manifest.batch_id < before:
                return manifest
        return _Manifest(-1, [])

    def _scan(self, part_names: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in part_names)
        )

    def _merged(self, part_names: list[str], matching: DataFrame | None) -> DataFrame:
        if not part_names:
            return literal_frame(self._spark, [], self._schema)
        rows = self._scan(part_names)
        if matching is not None:
            rows = lookup_join(
                _filter_by_key_range(rows, matching), matching, matching.columns
            )
        return self._merge(rows) if len(part_names) > 1 else rows

    def _publish(
        self,
        batch_id: int,
        rows: DataFrame,
        n_batches: int,
        retained: Parts,
        previous: _Manifest,
    ) -> None:
        metadata = {"batch_id": batch_id}
        with versions.new_version(self._spark, self._path, metadata) as folder:
            rows.write.parquet(folder)
            metadata["parts"] = [*retained, (posixpath.basename(folder), n_batches)]
        self._written_here.add(posixpath.basename(folder))
        # Retain the previous version's parts for active readers and for a replay of this batch.
        for stale_part in self._written_here - {
            name for name, _ in (*metadata["parts"], *previous.parts)
        }:
            files.remove_own_folder(self._spark, f"{self._path}/{stale_part}")
            self._written_here.remove(stale_part)


def _filter_by_key_range(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter to each key's min/max range. A batch's IDs tend to cluster, so the scan can skip most older parts."""
    bounds = keys_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in keys_df.columns)
    ).first()
    for name, (lower_bound, upper_bound) in zip(keys_df.columns, bounds):
        rows = rows.where(F.col(name).between(F.lit(lower_bound), F.lit(upper_bound)))
    return rows
