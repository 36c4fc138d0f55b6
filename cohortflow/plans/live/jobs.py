"""Streaming jobs. Each ingests the files that have arrived since its last run with the same ``output_dir``."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cohortflow import study
from cohortflow.functions.clock import bucket_start
from cohortflow.functions.rowwise import null_count
from cohortflow.models.linear import Linear
from cohortflow.operators.imputation import MeanImputer
from cohortflow.operators.stages import ScoreBucketizer
from cohortflow.runtime import checkpoint, resolve_output_dir
from cohortflow.sources.folders import run_once
from cohortflow.sources.keyed_table import KeyedTable
from cohortflow.sources.tables import read_cohort, stream_table
from cohortflow.streaming.scoring import write_deduplicated_scores
from cohortflow.streaming.sensors import SensorTables


def stream_sensor_bouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 1,
) -> DataFrame:
    """Update the stored table of five-minute sensor means with new samples and return it."""
    tables = SensorTables(
        spark, resolve_output_dir(spark, output_dir, "live-bouts"), buckets=buckets
    )
    tables.follow_bouts(stream_table(spark, data_dir, "actigraphy")).awaitTermination()
    bout_start = bucket_start("bucket", tables.rules.bout_seconds).alias("bout_start")
    return tables.bouts().select("id", bout_start, "samples", "enmo", "anglez")


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 1,
) -> DataFrame:
    """Update the stored table of daily wear and activity counts with new samples and return it."""
    tables = SensorTables(
        spark, resolve_output_dir(spark, output_dir, "live-days"), buckets=buckets
    )
    tables.follow_days(stream_table(spark, data_dir, "actigraphy")).awaitTermination()
    return tables.days().withColumnRenamed("day", "relative_date_pciat")


def stream_severity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one predicted total and class for each participant ingested so far.

    The imputation, regression and bucketing pipeline is fitted and saved once, so restarts score with the same model.
    """
    output_path = resolve_output_dir(spark, output_dir, "live-scores")
    features = study.CLINIC_FEATURES

    def fit_and_save(path):
        stages = [
            MeanImputer(features),
            Linear(features=features, label="pciat_total"),
            ScoreBucketizer(edges=study.TUNED_EDGES),
        ]
        labelled = checkpoint(
            read_cohort(spark, data_dir, features, having=["pciat_total"])
        )
        Pipeline(stages=stages).fit(labelled).save(path)

    pipeline_model = PipelineModel.load(
        run_once(spark, f"{output_path}/chain", fit_and_save)
    )
    participant_stream = stream_table(spark, data_dir, "new_participants").select(
        "id", *features, null_count(features).alias("features_filled")
    )
    scored = pipeline_model.transform(participant_stream).selectExpr(
        "id",
        "features_filled",
        "prediction AS predicted_total",
        "predicted_class AS sii",
    )
    table = KeyedTable(
        spark,
        f"{output_path}/scores",
        "id string, features_filled int, predicted_total double, sii int",
        ["id"],
    )
    write_deduplicated_scores(
        scored, table, f"{output_path}/progress"
    ).awaitTermination()
    return table.read()
