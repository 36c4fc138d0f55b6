"""Incrementally update activity bouts and daily counts from streaming sensor samples.

Arbitrarily late samples must be included and participants' clocks are not synchronized, so no watermark can finalize
a bout and a state store would grow without bound. Instead, a table stores running sums for each bout, and each
micro-batch updates the affected rows.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.activity import ActivityRules, count_daily_bouts
from cohortflow.runtime import checkpoint
from cohortflow.sources.keyed_table import KeyedTable
from cohortflow.streaming.upserts import start_upserts

_SIGNALS = ("enmo", "anglez")
_BOUT_KEYS = ["id", "day", "bucket"]
_BOUT_SCHEMA = "id string, day int, bucket long, samples long, " + ", ".join(
    f"{signal}_sum double, {signal}_n long" for signal in _SIGNALS
)


@dataclass(frozen=True)
class SensorTables:
    """Manage the bout table, daily table and streaming checkpoint under ``root``, which only one stream may use.

    Both tables are partitioned by day and into ``buckets`` participant buckets. Use roughly one bucket per million
    daily participants.
    """

    spark: SparkSession
    root: str
    rules: ActivityRules = field(default_factory=ActivityRules)
    buckets: int = 1

    def follow_bouts(
        self, samples: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates ``bouts()``."""
        return start_upserts(
            samples,
            "bouts",
            self._bout_table,
            self._update_bouts,
            f"{self.root}/progress",
            interval,
        )

    def follow_days(
        self, samples: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates ``bouts()`` and ``days()``."""
        return start_upserts(
            samples,
            "days",
            self._bout_table,
            self._update_days,
            f"{self.root}/progress",
            interval,
        )

    def bouts(self) -> DataFrame:
        """Return the wear-time sample count, mean movement and mean arm angle per participant and ``bucket``."""
        return _compute_signal_means(self._bout_table.read())

    def days(self) -> DataFrame:
        """Return the stored ``count_daily_bouts`` results per participant and ``day``."""
        return self._day_table.read()

    @property
    def _bout_table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/bouts",
            _BOUT_SCHEMA,
            _BOUT_KEYS,
            "day",
            self.buckets,
        )

    @property
    def _day_table(self) -> KeyedTable:
        count_fields = ", ".join(
            f"{name}_bouts long" for name in ["valid", *self.rules.features]
        )
        schema = f"id string, day int, {count_fields}, is_valid boolean"
        return KeyedTable(
            self.spark, f"{self.root}/days", schema, ["id", "day"], "day", self.buckets
        )

    def _sums(self, samples: DataFrame) -> DataFrame:
        signal_aggs = [
            expr(sql)
            for name in _SIGNALS
            for sql in (f"sum({name}) AS {name}_sum", f"count({name}) AS {name}_n")
        ]
        bouts = samples.where("non_wear_flag = 0").groupBy(
            "id", self.rules.bout().alias("bucket")
        )
        return checkpoint(
            bouts.agg(count("*").alias("samples"), *signal_aggs).withColumn(
                "day", self.rules.day()
            )
        )

    def _update_bouts(self, samples: DataFrame, label: str) -> DataFrame:
        """Merge a micro-batch into the stored sums and return the sums for that batch only."""
        table = self._bout_table
        batch_sums = self._sums(samples)
        if label not in table.labels():
            combined = table.lookup(batch_sums.select(*_BOUT_KEYS)).unionByName(
                batch_sums
            )
            totals = [
                F.sum(name).alias(name) for name in combined.drop(*_BOUT_KEYS).columns
            ]
            table.upsert(combined.groupBy(*_BOUT_KEYS).agg(*totals), label)
        return batch_sums

    def _update_days(self, samples: DataFrame, label: str) -> None:
        """Recompute the affected days from their bouts, since a late sample can also decrease a count."""
        affected_days = (
            self._update_bouts(samples, label).select("id", "day").distinct()
        )
        self._day_table.upsert(
            count_daily_bouts(
                _compute_signal_means(self._bout_table.lookup(affected_days)),
                self.rules,
            ),
            label,
        )


def _compute_signal_means(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        "id",
        "bucket",
        "samples",
        *(f"try_divide({name}_sum, {name}_n) AS {name}" for name in _SIGNALS),
    )
