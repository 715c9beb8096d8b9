"""Plan which numbered source batches a table still has to ingest."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.incremental import AppendTable


class IngestionBatch(NamedTuple):
    """A planned `commit` that ingests batch `batch_no`, with its `row_count` at planning time."""

    commit: int
    batch_no: int
    row_count: int

    def rows_of(self, raw_df: DataFrame) -> DataFrame:
        """Filter a raw feed to the rows in this batch."""
        return raw_df.filter(F.col("batch_no") == self.batch_no)


def plan_pending_batches(
    plan_dir: str, feeds: Sequence[DataFrame], last_commit: int | None
) -> list[IngestionBatch]:
    """Return the batches to ingest after `last_commit`, in order. Store the plan in `plan_dir`.

    A batch is scheduled whenever its row count differs from its last planned count. A batch that
    was still landing during an earlier run, or that arrives out of order, is therefore ingested
    in full, so ingestion must be idempotent for rows already seen. The plan is persisted before
    it is executed, so a resumed run assigns the same batch to each commit.
    """
    spark = feeds[0].sparkSession
    plan_table = AppendTable(
        spark, plan_dir, "commit bigint, batch_no bigint, row_count bigint"
    )
    batches = sorted(IngestionBatch(*row) for row in plan_table.read().collect())
    planned_counts = {batch.batch_no: batch.row_count for batch in batches}
    current_counts = Counter()
    for raw_df in feeds:
        current_counts.update(dict(raw_df.groupBy("batch_no").count().collect()))

    num_existing = len(batches)
    for batch_no, row_count in sorted(current_counts.items() - planned_counts.items()):
        commit = max(batch_no, batches[-1].commit + 1) if batches else batch_no
        batches.append(IngestionBatch(commit, batch_no, row_count))
    if new_batches := batches[num_existing:]:
        rows = F.array(*(F.struct(*map(F.lit, batch)) for batch in new_batches))
        new_batches_df = (
            spark.range(1, numPartitions=1)
            .select(F.inline(rows))
            .toDF(*IngestionBatch._fields)
        )
        plan_table.append(new_batches[0].commit, new_batches_df)
    return [
        batch for batch in batches if last_commit is None or batch.commit > last_commit
    ]
