"""Online learning from the labelled profiles on the topic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profilemill.functions.head import HeadTrainer
from profilemill.functions.labels import encode_label
from profilemill.operators.fitting import learn_once
from profilemill.operators.messages import parse_messages
from profilemill.operators.pictures import attach_pictures, filter_readable
from profilemill.operators.scoring import Scorer, apply_head
from profilemill.operators.sums import shard_count
from profilemill.runtime import cached
from profilemill.sources.feeds import Feed
from profilemill.sources.locations import Location, VersionedOutput
from profilemill.sources.model_store import load_learner, load_report, save_model
from profilemill.sources.score_table import RememberingScorer
from profilemill.sources.sinks import Sink
from profilemill.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    Trigger,
    start_stream,
)

ONLINE_SCORE_SCHEMA = (
    "msg_offset bigint, label int, model_version int, probability double"
)

# Lower than in offline training, since every model version goes live immediately.
ONLINE_LEARNING_RATE = 0.0003


def start_online_learning(
    topic: Feed,
    scorer: Scorer,
    model_dir: Location,
    sink: Sink,
    checkpoint: Location,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    learning_rate: float = ONLINE_LEARNING_RATE,
    workers: int | None = None,
) -> StreamingQuery:
    """Score each batch with the current head and append `ONLINE_SCORE_SCHEMA` rows before training on its labels.

    Each model version is saved in `model_dir` with the optimizer state and the `batch.label` that produced it.
    That label identifies replayed batches, so none is trained on twice. The backbone is frozen, so picture
    features are cached. If `workers` is not set, it is derived from the size of each batch.
    """
    caching_scorer = RememberingScorer.of(scorer, checkpoint)
    if not VersionedOutput(model_dir).exist():
        initial_trainer = HeadTrainer.starting_from(scorer.model.head, learning_rate)
        save_model(
            scorer.model,
            model_dir,
            learner=initial_trainer,
            report={"model_version": 0},
        )

    def score_and_train(batch: MicroBatch) -> None:
        if VersionedOutput(model_dir).latest_label() == batch.label:
            return
        trainer = load_learner(model_dir)
        version = load_report(model_dir)["model_version"]
        pictures = (
            caching_scorer.describe(batch.rows)
            .withColumn("input", F.col("features"))
            .drop("probability")
        )
        pictures = apply_head(pictures, trainer.head, "input")
        with cached(
            filter_readable(attach_pictures(batch.rows, pictures, "msg_offset"))
        ) as scored_df:
            scores = scored_df.select(
                "msg_offset",
                "label",
                F.lit(version).alias("model_version"),
                "probability",
            )
            sink.append(scores, batch.label)
            labelled_df = scored_df.filter("label IS NOT NULL")
            if num_examples := labelled_df.count():
                num_shards = workers or shard_count(num_examples, 4 * trainer.inputs)
                trainer = learn_once(labelled_df, num_shards, trainer)
                report = {
                    "model_version": version + 1,
                    "examples": num_examples,
                    "workers": num_shards,
                }
                updated_model = replace(scorer.model, head=trainer.head)
                save_model(
                    updated_model,
                    model_dir,
                    label=batch.label,
                    learner=trainer,
                    report=report,
                )

    messages = parse_messages(topic.stream(skip_lost=True), ("gender", "picture"))
    labelled_pictures = messages.select(
        "msg_offset", "picture", encode_label("gender").alias("label")
    )
    return start_stream(labelled_pictures, score_and_train, checkpoint, trigger)
