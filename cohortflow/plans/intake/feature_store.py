"""Activity feature store, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from cohortflow.operators.activity import ActivityRules, activity_features
from cohortflow.runtime import checkpoint
from cohortflow.sources.keyed_table import KeyedTable

UNNAMED = "unnamed"


class FeatureStore:
    """Activity features keyed by participant. ``origin`` is ``kept`` (initial load), ``inserted`` or ``replaced``."""

    def __init__(self, spark: SparkSession, path: str, rules: ActivityRules):
        feature_schema = ", ".join(f"{name} double" for name in rules.features)
        self.rules = rules
        self.table = KeyedTable(
            spark, path, f"id string, {feature_schema}, origin string", ["id"]
        )

    def load(self, samples: DataFrame) -> None:
        """Compute and store features for the initial load. Does nothing if it has already been applied."""
        self.table.upsert(
            activity_features(samples, self.rules).withColumn("origin", lit("kept")),
            "first-load",
        )

    def deliver(self, samples: DataFrame, name: str | None = None) -> None:
        """Upsert features for the participants in a delivery, recomputed from these samples only.

        Deliveries are idempotent per ``name``; reusing a name with different samples raises ``ValueError``. Unnamed
        deliveries are deduplicated by content hash, regardless of their file names.
        """
        if name == UNNAMED:
            raise ValueError(f"The name {UNNAMED!r} is reserved.")
        digest = _content_hash(samples)
        applied = [label.rpartition("-") for label in self.table.labels()]
        if any(
            applied_name == name and applied_digest != digest
            for applied_name, _, applied_digest in applied
        ):
            raise ValueError(
                f"A delivery named {name!r} has been applied before, with other samples."
            )
        if any(
            applied_digest == digest and name in (None, applied_name)
            for applied_name, _, applied_digest in applied
        ):
            return
        features = checkpoint(activity_features(samples, self.rules))
        existing = self.table.lookup(features.select("id")).select(
            "id", lit("replaced").alias("origin")
        )
        updates = features.join(existing, "id", "left").fillna("inserted", "origin")
        self.table.upsert(updates, f"{name or UNNAMED}-{digest}")


def _content_hash(samples: DataFrame) -> str:
    """Return an order-independent hash of the rows. Null flags are included so that null positions affect the hash."""
    row_hash = xxhash64(*samples.columns, *map(isnull, samples.columns)).cast(
        "decimal(20, 0)"
    )
    row_count, hash_sum = samples.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}x{int(hash_sum or 0) % 2**64:016x}"
