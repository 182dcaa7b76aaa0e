"""Buffer early-arriving facts until a later dump of the tree makes their keys reachable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint, measure_size
from branchbook.sources.schemas import RAW_FACT_SCHEMA, get_column_names
from branchbook.sources.tables import PartitionedTable, collect_distinct_values
from branchbook.streaming.sinks import (
    BATCH_ID_FIELD,
    BUCKET_FIELD,
    StreamJob,
    compute_bucket,
    read_or_empty,
)

_FACT_COLUMNS = get_column_names(RAW_FACT_SCHEMA)
_RELEASE_FIELDS = (("released_at", "TIMESTAMP"), ("location", "STRING"))


@dataclass(frozen=True)
class PendingFacts(StreamJob):
    """Routes valid facts with no matching key in ``reached`` to the ``waiting`` or ``released`` table.

    A fact is released by the earliest dump in which its key is reachable, whether the fact or the dump arrives first.
    Dumps must arrive complete and in chronological order. Both streams feed one query, so the tables have one writer.
    Pending facts are hashed by key into ``n_buckets`` partitions, each rewritten only when facts in it are released.
    """

    reached: MeasuredFrame
    n_buckets: int = 16

    @property
    def waiting(self) -> PartitionedTable:
        return self._table("waiting", (*RAW_FACT_SCHEMA, BUCKET_FIELD), "bucket")

    @property
    def released(self) -> PartitionedTable:
        return self._table(
            "released", (*RAW_FACT_SCHEMA, *_RELEASE_FIELDS, BATCH_ID_FIELD), "batch_id"
        )

    @property
    def released_keys(self) -> PartitionedTable:
        return self._table(
            "released_keys",
            (("pk", "BIGINT"), *_RELEASE_FIELDS, BATCH_ID_FIELD),
            "batch_id",
        )

    def writer(self, facts_df: DataFrame, dumps_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            facts_df.select(_FACT_COLUMNS).unionByName(
                dumps_df, allowMissingColumns=True
            ),
            self.process,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dumps = checkpoint(
            batch_df.where("dump_time IS NOT NULL").select(
                "dump_time", "pk", "fk", "location"
            )
        )
        if dumps.max_rows:
            self.released_keys.overwrite(
                self._newly_reached(dumps, batch_id).withColumn(
                    "batch_id", F.lit(batch_id)
                )
            )
        released_keys = measure_size(
            read_or_empty(self.released_keys), any_new=f"bool_or(batch_id = {batch_id})"
        )
        release_lookup = released_keys.select("pk", *get_column_names(_RELEASE_FIELDS))

        self.waiting.recover()
        affected_buckets = []
        if released_keys.figures["any_new"]:
            affected_buckets = collect_distinct_values(
                join_lookup(
                    read_or_empty(self.waiting),
                    released_keys.select("pk"),
                    how="left_semi",
                ),
                "bucket",
            )
        unmatched_df = join_lookup(
            batch_df.where("dump_time IS NULL").select(_FACT_COLUMNS),
            self.reached,
            how="left_anti",
        )
        enriched_df = checkpoint(
            join_lookup(unmatched_df, release_lookup, how="left")
        ).rows
        resolved_df = join_lookup(
            self.waiting.read_partitions(affected_buckets).select(_FACT_COLUMNS),
            release_lookup,
        )

        # Write released facts before removing them from the waiting table, so a retry cannot lose them.
        released_df = enriched_df.where("released_at IS NOT NULL").unionByName(
            resolved_df
        )
        self.released.append_once(
            released_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )
        self.waiting.rewrite(
            affected_buckets,
            lambda df: join_lookup(df, released_keys.select("pk"), how="left_anti"),
        )
        pending_df = enriched_df.where("released_at IS NULL").select(
            "*", compute_bucket("pk", self.n_buckets)
        )
        self.waiting.append_once(pending_df, batch_id)

    def _newly_reached(self, dumps: MeasuredFrame, batch_id: int) -> DataFrame:
        """Return the newly reachable keys, each with the time and location from the earliest dump that resolves it."""
        previous_keys_df = read_or_empty(self.released_keys).where(
            f"batch_id < {batch_id}"
        )
        return (
            traverse_ancestors(dumps, by=["dump_time"])
            .reached.rows.join(self.reached.for_join(), "pk", "left_anti")
            .join(previous_keys_df, "pk", "left_anti")
            .groupBy("pk")
            .agg(
                F.expr("min(dump_time) AS released_at"),
                F.expr("min_by(location, dump_time) AS location"),
            )
        )

    def read(self) -> DataFrame:
        """Read all released and pending facts. ``released_at`` and ``location`` are null for pending facts."""
        combined_df = read_or_empty(self.released).unionByName(
            read_or_empty(self.waiting), allowMissingColumns=True
        )
        return combined_df.drop("batch_id", "bucket")
