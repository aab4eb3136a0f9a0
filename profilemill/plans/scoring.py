"""Queries that score streams and tables with the saved model and evaluate its performance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill.functions.labels import VALIDATION, predicted_class, encode_label
from profilemill.functions.text import extract_country
from profilemill.jobs.editor import fill_predictions
from profilemill.operators import metrics, scoring
from profilemill.operators.drift import compute_feature_drift
from profilemill.operators.examples import split_examples
from profilemill.operators.history import changed_pictures
from profilemill.operators.pictures import filter_readable
from profilemill.operators.scoring import Scorer
from profilemill.runtime import materialize, create_work_folder
from profilemill.sources.model_store import load_model, save_model
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.sinks import FolderSink
from profilemill.sources.tables import Tables
from profilemill.streaming import monitors
from profilemill.streaming.consumers import run_ingest_and_scoring
from profilemill.streaming.ingest import start_ingest
from profilemill.streaming.runner import AVAILABLE_NOW_TRIGGER, await_streams
from profilemill.streaming.scoring import (
    SCORED_MESSAGES,
    SCORED_UNLABELLED,
    start_scoring,
    start_scoring_unlabelled,
)


def _scorer(tables: Tables) -> Scorer:
    return Scorer(tables.model(), tables.picture_host())


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    profiles_with_gender = tables.read("stored_profiles").filter("gender IS NOT NULL")
    labelled = profiles_with_gender.select(
        "id", "picture", "address", encode_label("gender").alias("label")
    )
    return filter_readable(_scorer(tables).score(labelled, "id"))


def _score_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_examples(
        _score_examples(spark, data_dir).select("id", "label", "probability")
    )


def score_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the picture of every message on the topic."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark)
    score_sink = FolderSink(work_dir / "scores", SCORED_MESSAGES)
    await_streams(
        start_scoring(
            tables.topic(),
            _scorer(tables),
            work_dir / "checkpoint",
            score_sink,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return score_sink.read()


def stream_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify only the streamed profiles that have no gender label."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark)
    score_sink = FolderSink(work_dir / "scores", SCORED_UNLABELLED)
    await_streams(
        start_scoring_unlabelled(
            tables.topic(),
            _scorer(tables),
            work_dir / "checkpoint",
            score_sink,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return score_sink.read()


def stream_store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and store a prediction with each profile, so that the editor can display it."""
    tables = Tables(spark, data_dir)
    table = tables.working_table()
    await_streams(
        start_ingest(
            tables.topic(),
            table,
            create_work_folder(spark),
            AVAILABLE_NOW_TRIGGER,
            scorer=_scorer(tables),
        )
    )
    return table.read()


def ingest_and_score_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and scoring concurrently on the topic, and reconcile the table with the score log."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark)
    table = ProfileTable(work_dir / "table")
    score_sink = FolderSink(work_dir / "scores", SCORED_MESSAGES)
    run_ingest_and_scoring(
        tables.topic(), table, _scorer(tables), score_sink, work_dir / "checkpoints"
    )
    return scoring.reconcile_scores(table.read(), score_sink.read())


def stream_daily_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agreement monitor and return its stored daily metrics: failures, mean score and label agreement."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark)
    metrics_dir = work_dir / "figures"
    await_streams(
        monitors.start_daily_agreement(
            tables.topic(),
            _scorer(tables),
            metrics_dir,
            work_dir / "checkpoint",
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return monitors.read_metrics(metrics_dir, monitors.DAILY_AGREEMENT_SCHEMA)


def score_url_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a batch of picture URLs with `mean` scaling, preserving request positions and duplicates."""
    tables = Tables(spark, data_dir)
    scorer = Scorer(replace(tables.model(), scaling="mean"), tables.picture_host())
    return scorer.score(tables.read("score_requests"), "request_id", "url").drop(
        "probability"
    )


def score_with_reloaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model the same way training does, then reload it and score every profile."""
    tables = Tables(spark, data_dir)
    model_dir = create_work_folder(spark)
    save_model(tables.model(), model_dir)
    scorer = Scorer(load_model(model_dir), tables.picture_host())
    return scorer.score(tables.read("stored_profiles").select("id", "picture"), "id")


def score_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved classification head to a table of precomputed feature vectors."""
    tables = Tables(spark, data_dir)
    scored = scoring.apply_head(
        tables.read("embeddings"), tables.model().head, "embedding"
    )
    return scored.withColumn("predicted", predicted_class(F.col("probability")))


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill model predictions for profiles that have no manually entered prediction."""
    tables = Tables(spark, data_dir)
    return fill_predictions(tables.working_table(), _scorer(tables))


def rescore_changed_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the profiles that an ingest run inserts or updates with a different picture."""
    tables = Tables(spark, data_dir)
    changed = changed_pictures(
        tables.read("stored_profiles"), tables.read("profile_messages")
    )
    return _scorer(tables).score(materialize(changed), "id")


def scaling_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where stream and batch scoring disagree because they scale pixels differently."""
    tables = Tables(spark, data_dir)
    return scoring.compare_scalings(
        tables.payloads(), tables.read("stored_profiles"), tables.model()
    )


def picture_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily per-feature drift from the training pictures, to help decide when to retrain."""
    tables = Tables(spark, data_dir)
    return compute_feature_drift(
        tables.read("stored_profiles"), tables.read("profile_messages"), _scorer(tables)
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's loss and accuracy on the training and validation splits."""
    return metrics.compute_loss_and_accuracy(_score_splits(spark, data_dir), by="split")


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's ROC AUC on each split."""
    return metrics.compute_roc_auc(_score_splits(spark, data_dir), by="split")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the validation split at every threshold, for threshold tuning."""
    return metrics.compute_precision_recall(
        _score_splits(spark, data_dir).filter(F.col("split") == VALIDATION)
    )


def prediction_confusion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix per country, for error analysis."""
    examples = _score_examples(spark, data_dir).withColumn(
        "country", extract_country(F.col("address"))
    )
    return metrics.compute_confusion_matrix(examples, by="country")
