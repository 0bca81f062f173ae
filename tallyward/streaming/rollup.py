"""A second level of aggregation on top of a streaming aggregate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.frames import empty_like, union_by_name
from tallyward.sources.workspace import cached
from tallyward.streaming.runner import StreamJob


def maintain_rollup(
    job: StreamJob,
    contributions: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    present: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally maintain a report of totals, and return it when the stream terminates.

    `contributions` is a streaming aggregate grouped by `key`, whose first column must be an id. Its measures are
    summed per `by`, and `present` builds the report from those totals. Spark cannot chain aggregations in update
    mode, so each micro-batch retracts the previous contributions of its keys and adds the new ones.
    """
    measures = [name for name in contributions.columns if name not in (*key, *by)]

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*by).agg(
            *(
                F.sum(name).cast(contributions.schema[name].dataType).alias(name)
                for name in measures
            )
        )

    contributions_table = job.range_table("contributions", key, like=contributions)
    totals_table = job.table("totals", sum_measures(empty_like(contributions)))
    report_table = job.table("report", present(totals_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Totals are committed first, with the batch id, so a replay skips them. The remaining writes are idempotent.
        with cached(batch_df):
            if totals_table.note() != batch_id:
                retractions = contributions_table.lookup(batch_df).withColumns(
                    {name: -F.col(name) for name in measures}
                )
                totals_table.replace(
                    sum_measures(
                        union_by_name([totals_table.read(), retractions, batch_df])
                    ),
                    note=batch_id,
                )
            contributions_table.upsert(batch_df)
        report_table.replace(present(totals_table.read()))

    job.run(
        contributions=contributions.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
    )
    return report_table.read()
