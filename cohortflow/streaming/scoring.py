"""Streaming inference with a fitted model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortflow.runtime import checkpoint
from cohortflow.sources.keyed_table import KeyedTable
from cohortflow.streaming.upserts import start_upserts


def write_deduplicated_scores(
    scored_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write one score per key, regardless of how often or how late duplicates arrive.

    Each micro-batch is deduplicated against the target table, so the query is stateless.
    """

    def write_batch(batch_df, label):
        deduplicated_df = checkpoint(batch_df.dropDuplicates(list(table.keys)))
        table.upsert(
            deduplicated_df.join(
                table.lookup(deduplicated_df.select(*table.keys)),
                list(table.keys),
                "left_anti",
            ),
            label,
        )

    return start_upserts(
        scored_df, "scores", table, write_batch, checkpoint_dir, trigger_interval
    )
