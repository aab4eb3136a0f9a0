"""Command-line interface with one subcommand per job.

A TOPIC is a folder or `kafka://host:port/name`. PICTURES is a Parquet table of downloaded images; if omitted,
images are fetched over HTTP. With `--store`, all writes to the profile table are mirrored to an external
store, and a read-only TABLE may be `store://`. Without `--output`, only the first 20 rows of a result are
printed, with long cells truncated. Streams run continuously, or with `--once`, stop when they have caught up.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession

from profilemill import schemas
from profilemill.jobs import editor, polling, training, validation, vectors
from profilemill.jobs.end_to_end import run_all_stages
from profilemill.jobs.erasure import erase_deleted
from profilemill.jobs.repairs import Quarantine, replay_repairs
from profilemill.operators import edits, vocabulary
from profilemill.operators.changes import MessageOrder
from profilemill.operators.drift import compute_feature_drift
from profilemill.operators.examples import training_sample
from profilemill.operators.fitting import BATCH_SIZE, EPOCHS, TrainingSettings
from profilemill.operators.history import edit_audit
from profilemill.operators.links import find_download_failures
from profilemill.operators.messages import messages_from_table
from profilemill.operators.neighbors import MAX_CELLS, DEFAULT_NUM_NEIGHBORS
from profilemill.operators.pictures import MAX_PIXELS_SETTING, from_image_source
from profilemill.operators.scoring import Scorer
from profilemill.plans.catalog import find_query
from profilemill.runtime import (
    build_session,
    materialize,
    create_small_dataframe,
    repartition_small_input,
)
from profilemill.sources.feeds import FileFeed
from profilemill.sources.http import HttpClient
from profilemill.sources.locations import Location, VersionedOutput
from profilemill.sources.model_store import load_base_model, load_model
from profilemill.sources.outside_store import ExternalStore
from profilemill.sources.picture_hosts import (
    LivePictureHost,
    PictureHost,
    StoredPictureHost,
    read_image_folder,
)
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.sinks import ConsoleSink, FolderSink, Sink
from profilemill.sources.text_lines import read_numbered_lines
from profilemill.sources.topics import FolderTopic, KafkaTopic
from profilemill.streaming import monitors
from profilemill.streaming.consumers import keep_store_current
from profilemill.streaming.ingest import start_edits, start_ingest
from profilemill.streaming.learning import start_online_learning
from profilemill.streaming.producer import run_producer
from profilemill.streaming.resends import start_deduplication
from profilemill.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    processing_time_trigger,
    await_streams,
)
from profilemill.streaming.scoring import (
    SCORING_SECONDS,
    start_scoring,
    start_scoring_unlabelled,
)

# Parsed values of a repeatable KEY=VALUE option.
Pairs = list[tuple[str, str]]


def _option(help_text: str, default: object = None):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """Options shared by all subcommands."""

    show_rows: int | None = _option("how many rows to print when there is no --output")
    full_cells: bool = _option("print long cells without cutting them", False)
    batch_bytes: int | None = _option("how much of a folder a stream takes per batch")
    batch_messages: int | None = _option(
        "how many messages a stream takes from Kafka per batch"
    )
    kafka_option: Pairs | None = _option(
        "an option of the Kafka connector, such as kafka.max.block.ms=5000"
    )
    store: str | None = _option(
        "the Spark format of an outside store, such as org.apache.spark.sql.cassandra"
    )
    store_option: Pairs | None = _option(
        "an option of that store, such as table=profiles"
    )
    max_download_bytes: int | None = _option(
        "give up larger downloads with the error too_large"
    )
    max_pixels: int | None = _option(
        "give larger pictures the error too_large instead of unpacking them"
    )


class CliCommands:
    """Each public method is a subcommand. Required parameters become positional arguments, the rest options."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        self._spark, self._settings = spark, settings
        self._client = HttpClient(max_bytes=settings.max_download_bytes)
        if settings.max_pixels:
            spark.conf.set(MAX_PIXELS_SETTING, settings.max_pixels)

    def poll(
        self,
        url: str,
        topic: str,
        folder: Location,
        seconds: float = polling.RUN_SECONDS,
        per_second: float = polling.CALLS_PER_SECOND,
        calls: int | None = None,
    ) -> None:
        """Poll the profile API for a limited time, saving responses to FOLDER and publishing profiles on arrival."""
        polling.poll(
            polling.PollingRun(url, seconds, per_second, calls),
            self._topic(topic),
            folder,
            self._client,
        )

    def publish(
        self,
        source: Location,
        topic: str,
        folder: Location,
        time_limit: float | None = None,
    ) -> None:
        """Publish profiles from stored API responses. FOLDER holds the checkpoint and the skipped responses."""
        responses = self._feed(source, schemas.API_RESPONSES)
        skipped_sink = FolderSink(folder / "skipped")
        run_producer(
            responses,
            self._topic(topic),
            skipped_sink,
            folder / "checkpoint",
            time_limit,
        )

    def ingest(
        self,
        topic: str,
        table: Location,
        checkpoint: Location,
        name: str | None = None,
        model: Location | None = None,
        pictures: Location | None = None,
        by_offset: bool = False,
        once: bool = False,
    ) -> None:
        """Upsert the topic into the profile table; with a model, also store a prediction for each profile.

        Writes are ordered by send time so they can be merged with edits. With --by-offset, the last to arrive wins.
        """
        order = MessageOrder.ARRIVAL if by_offset else MessageOrder.SEND_TIME
        scorer = self._scorer(model, pictures) if model else None
        feed = self._topic(topic)
        target = self._table(table, name)
        await_streams(
            start_ingest(
                feed, target, checkpoint, _get_trigger(once), order=order, scorer=scorer
            )
        )

    def drop_resends(
        self, topic: str, output_topic: str, checkpoint: Location, once: bool = False
    ) -> None:
        """Copy a topic, deduplicating messages resent by producers."""
        await_streams(
            start_deduplication(
                self._topic(topic),
                self._topic(output_topic),
                checkpoint,
                _get_trigger(once),
            )
        )

    def monitor(
        self,
        topic: str,
        folder: Location,
        model: Location | None = None,
        pictures: Location | None = None,
        seconds: float = 60.0,
        once: bool = False,
    ) -> None:
        """Stream metrics to FOLDER: hourly counts, write activity and, with a model, daily prediction agreement."""
        feed = self._topic(topic)
        trigger = _get_trigger(once, seconds)
        checkpoints = folder / "checkpoints"
        scorer = self._scorer(model, pictures) if model else None
        streams = [
            monitors.start_hourly_counts(
                feed, folder / "hourly", checkpoints / "hourly", trigger
            ),
            monitors.start_activity_log(
                feed, folder / "activity", checkpoints / "activity", trigger
            ),
        ]
        if scorer:
            streams += [
                monitors.start_daily_agreement(
                    feed, scorer, folder / "daily", checkpoints / "daily", trigger
                )
            ]
        await_streams(*streams)

    def load_profiles(self, table: Location, export: Location) -> None:
        """Load a Parquet export with one row per ID into the profile table."""
        ProfileTable(table).load(export.read_table(schemas.PROFILES))

    def edit(self, table: Location, requests: Location) -> None:
        """Apply a log of inserts, updates and deletes to the profile table."""
        editor.apply_edits(
            self._table(table), requests.read_table(schemas.EDIT_REQUESTS)
        )

    def edit_stream(
        self,
        table: Location,
        requests: Location,
        checkpoint: Location,
        once: bool = False,
    ) -> None:
        """Apply edit requests as they arrive in a folder."""
        await_streams(
            start_edits(
                self._feed(requests, schemas.EDIT_REQUESTS),
                self._table(table),
                checkpoint,
                _get_trigger(once),
            )
        )

    def sync_store(
        self, topic: str, requests: Location, folder: Location, once: bool = False
    ) -> None:
        """Sync the external store from the topic and a folder of edit requests. FOLDER holds the state."""
        feeds = self._topic(topic), self._feed(requests, schemas.EDIT_REQUESTS)
        keep_store_current(self._store(), *feeds, folder, _get_trigger(once))

    def replay(self, quarantine: Location, repairs: Location, table: Location) -> None:
        """Replay repaired dead letters into the profile table. For ingest, QUARANTINE is TABLE/rejected_messages."""
        dead_letters = Quarantine(quarantine)
        replay_repairs(
            dead_letters,
            repairs.read_table(schemas.MESSAGE_REPAIRS),
            self._table(table),
        )
        dead_letters.outcomes().groupBy("resolved", "reason").count().show()
        print(
            f"{dead_letters.unmatched_repairs().count()} repairs match no dead letter; see {dead_letters.replays.latest()}"
        )

    def erase(
        self,
        messages: Location,
        requests: Location,
        responses: Location,
        output: Location,
    ) -> None:
        """Copy the three archives to OUTPUT, removing deleted profiles and writing an erasure receipt for each."""
        erase_deleted(
            messages.read_table(), requests.read_table(), responses.read_table(), output
        )

    def audit(
        self,
        export: Location,
        topic: str,
        requests: Location,
        output: Location | None = None,
    ) -> None:
        """Report the values changed by each edit request. EXPORT is the snapshot before all messages and requests."""
        change_logs = self._topic(topic).read(), requests.read_table(
            schemas.EDIT_REQUESTS
        )
        self._sink(output).append(
            edit_audit(export.read_table(schemas.PROFILES), *change_logs)
        )

    def failures(
        self,
        responses: Location,
        topic: str,
        pictures: Location | None = None,
        output: Location | None = None,
    ) -> None:
        """Report the cause of each failed download among the poller's RESPONSES and the topic's images."""
        messages = self._topic(topic).read()
        self._sink(output).append(
            find_download_failures(
                responses.read_table(), messages, self._host(pictures)
            )
        )

    def list_profiles(self, table: Location, output: Location | None = None) -> None:
        """List the profiles in the table."""
        self._sink(output).append(edits.listing(self._profiles(table)))

    def lookup(
        self, table: Location, requests: Location, output: Location | None = None
    ) -> None:
        """Resolve a table of lookup requests against the profile table."""
        lookup_requests = requests.read_table(schemas.LOOKUP_REQUESTS)
        profiles = self._profiles(
            table, wanted=lookup_requests.selectExpr("lower(target_id) AS id")
        )
        self._sink(output).append(edits.resolve_lookups(lookup_requests, profiles))

    def compact(self, table: Location) -> None:
        """Compact the profile table and print the obsolete folders."""
        print(*ProfileTable(table).compact(), sep="\n")

    def republish(self, table: Location, topic: str) -> None:
        """Publish every profile in the table to backfill a topic for a new consumer."""
        self._topic(topic).append(
            materialize(messages_from_table(self._profiles(table)))
        )

    def extract_features(
        self, pictures: Location, backbone: Location, output: Location
    ) -> None:
        """Save pooled features for a table of images. BACKBONE is an .onnx file or a saved model containing one."""
        files = repartition_small_input(pictures.read_table(schemas.PICTURE_FILES))
        training.store_picture_features(files, load_base_model(backbone), output)

    def train(
        self,
        table: Location,
        backbone: Location,
        model: Location,
        pictures: Location | None = None,
        epochs: int = EPOCHS,
        batch_size: int = BATCH_SIZE,
        seed: int = 0,
        sample: int | None = None,
        workers: int | None = None,
        no_augment: bool = False,
    ) -> None:
        """Train a classifier and save it to MODEL. BACKBONE is an .onnx file or a saved model containing one."""
        profiles = self._profiles(table)
        training_profiles = training_sample(profiles, sample) if sample else profiles
        training_set = self._examples(training_profiles, pictures, backbone)
        settings = TrainingSettings(
            epochs, batch_size, seed, augment=not no_augment, workers=workers
        )
        training.train_classifier(training_set, model, settings)

    def finetune(
        self,
        table: Location,
        model: Location,
        tuned: Location,
        pictures: Location | None = None,
        steps: int = EPOCHS,
    ) -> None:
        """Fine-tune the head of MODEL and save it to TUNED, resuming from any checkpoint there."""
        training.finetune(
            self._examples(self._profiles(table), pictures, model), tuned, steps
        )

    def cross_validate(
        self,
        table: Location,
        backbone: Location,
        output: Location,
        pictures: Location | None = None,
        folds: int = validation.NUM_FOLDS,
        epochs: int = EPOCHS,
        batch_size: int = BATCH_SIZE,
        seed: int = 0,
    ) -> None:
        """Cross-validate a newly initialized head and write its out-of-fold scores and metrics to OUTPUT."""
        settings = TrainingSettings(epochs, batch_size, seed, augment=False)
        validation.cross_validate(
            self._examples(self._profiles(table), pictures, backbone),
            output,
            settings,
            folds,
        )

    def drift(
        self,
        table: Location,
        topic: str,
        model: Location,
        pictures: Location | None = None,
        output: Location | None = None,
    ) -> None:
        """Compute daily per-feature drift between the topic's images and the training images."""
        scorer = self._scorer(model, pictures)
        self._sink(output).append(
            compute_feature_drift(
                self._profiles(table), self._topic(topic).read(), scorer
            )
        )

    def learn_stream(
        self,
        topic: str,
        model: Location,
        folder: Location,
        pictures: Location | None = None,
        workers: int | None = None,
        once: bool = False,
    ) -> None:
        """Score the topic and train on it with online learning. FOLDER holds the scores and each model version."""
        feed = self._topic(topic)
        scorer = self._scorer(model, pictures)
        scores_sink = FolderSink(folder / "scores")
        model_dir = folder / "model"
        checkpoint = folder / "checkpoint"
        await_streams(
            start_online_learning(
                feed,
                scorer,
                model_dir,
                scores_sink,
                checkpoint,
                _get_trigger(once),
                workers=workers,
            )
        )

    def score_stream(
        self,
        topic: str,
        model: Location,
        checkpoint: Location,
        pictures: Location | None = None,
        output: Location | None = None,
        seconds: float = SCORING_SECONDS,
        only_unlabelled: bool = False,
        once: bool = False,
    ) -> None:
        """Classify the image of each profile on the topic."""
        start_stream = start_scoring_unlabelled if only_unlabelled else start_scoring
        scorer = self._scorer(model, pictures)
        await_streams(
            start_stream(
                self._topic(topic),
                scorer,
                checkpoint,
                self._sink(output),
                _get_trigger(once, seconds),
            )
        )

    def score_urls(
        self,
        urls: Location,
        model: Location,
        scaling: str | None = None,
        pictures: Location | None = None,
        output: Location | None = None,
    ) -> None:
        """Classify a table of image URLs. Scaling is `unit` or `mean` and defaults to the model's setting."""
        loaded_model = load_model(model)
        scoring_model = replace(loaded_model, scaling=scaling or loaded_model.scaling)
        scoring_model.check()
        requests = urls.read_table(schemas.SCORE_REQUESTS)
        self._sink(output).append(
            Scorer(scoring_model, self._host(pictures)).score(
                requests, "request_id", "url"
            )
        )

    def backfill(
        self, table: Location, model: Location, pictures: Location | None = None
    ) -> None:
        """Backfill predictions, preserving manually entered ones, and print counts by outcome."""
        editor.fill_predictions(
            self._table(table), self._scorer(model, pictures)
        ).groupBy("outcome").count().show()

    def run_all(
        self,
        topic: str,
        backbone: Location,
        folder: Location,
        pictures: Location | None = None,
        epochs: int = EPOCHS,
        no_augment: bool = False,
    ) -> None:
        """Ingest, train and score in one restartable run. FOLDER holds all three outputs."""
        settings = TrainingSettings(epochs, augment=not no_augment)
        run_all_stages(
            self._topic(topic),
            self._host(pictures),
            load_base_model(backbone),
            folder,
            settings,
        )

    def decode_folder(self, folder: Location, output: Location | None = None) -> None:
        """Decode a folder of JPEG or other image files to RGB pixels."""
        self._sink(output).append(from_image_source(read_image_folder(folder)))

    def load_vectors(
        self, lines: Location, output: Location, dimension: int = vocabulary.DIMENSION
    ) -> None:
        """Parse and save the vocabulary in LINES: a text file of word vectors, or a .parquet table of its lines."""
        vectors.store_vocabulary(_read_vector_lines(lines), output, dimension)

    def index_vectors(
        self,
        source: Location,
        index: Location,
        dimension: int = vocabulary.DIMENSION,
        max_cells: int = MAX_CELLS,
    ) -> None:
        """Build and save a search index for SOURCE: a stored vocabulary or any input accepted by load-vectors."""
        vectors.store_index(
            _load_vocabulary(source, dimension), index, max_cells=max_cells
        )

    def lookup_words(
        self,
        source: Location,
        words: list[str],
        dimension: int = vocabulary.DIMENSION,
        output: Location | None = None,
    ) -> None:
        """Look up vectors for WORDS in SOURCE: a stored vocabulary or any input accepted by load-vectors."""
        query_words = create_small_dataframe(self._spark, zip(words), "word string")
        self._sink(output, len(words)).append(
            vocabulary.attach_vectors(
                query_words, _load_vocabulary(source, dimension), "word"
            )
        )

    def similar_words(
        self,
        source: Location,
        words: list[str],
        neighbors: int = DEFAULT_NUM_NEIGHBORS,
        dimension: int = vocabulary.DIMENSION,
        index: Location | None = None,
        unknown_words: Location | None = None,
        output: Location | None = None,
    ) -> None:
        """Find the nearest neighbors of WORDS in SOURCE by cosine similarity, using exact search or a saved index."""
        query_words = create_small_dataframe(self._spark, zip(words), "word string")
        search_index = index and vectors.load_index(index)
        matches = vectors.similar_words(
            _load_vocabulary(source, dimension),
            query_words,
            neighbors,
            search_index,
            unknown_words,
        )
        self._sink(output, len(words) * neighbors).append(
            matches.orderBy("word", "rank")
        )

    def query(self, name: str, data_dir: str, output: Location | None = None) -> None:
        """Run a predefined query on a folder of tables."""
        self._sink(output).append(find_query(name)(self._spark, data_dir))

    def _topic(self, address: str) -> FolderTopic | KafkaTopic:
        if not address.startswith("kafka://"):
            return FolderTopic(
                Location(self._spark, address),
                bytes_per_batch=self._settings.batch_bytes,
            )
        options = dict(self._settings.kafka_option or ())
        if self._settings.batch_messages:
            options["maxOffsetsPerTrigger"] = str(self._settings.batch_messages)
        return KafkaTopic(
            self._spark, *address.removeprefix("kafka://").split("/", 1), options
        )

    def _feed(self, folder: Location, schema: str) -> FileFeed:
        return FileFeed(folder, schema, bytes_per_batch=self._settings.batch_bytes)

    def _store(self) -> ExternalStore:
        if not self._settings.store:
            raise ValueError(
                "this needs an outside store: name its format with --store"
            )
        return ExternalStore(
            self._spark, self._settings.store, dict(self._settings.store_option or ())
        )

    def _table(self, folder: Location, name: str | None = None) -> ProfileTable:
        return ProfileTable(
            folder, name, self._store() if self._settings.store else None
        )

    def _profiles(self, table: Location, wanted: DataFrame | None = None) -> DataFrame:
        return (
            self._store().read()
            if table.path == "store:"
            else ProfileTable(table).read(wanted)
        )

    def _sink(
        self, output: Location | None, untruncated_rows: int | None = None
    ) -> Sink:
        if output:
            return FolderSink(output)
        num_rows = (
            self._settings.show_rows or untruncated_rows or ConsoleSink.shown_rows
        )
        return ConsoleSink(
            num_rows, truncate=not (self._settings.full_cells or untruncated_rows)
        )

    def _host(self, pictures: Location | None) -> PictureHost:
        return (
            StoredPictureHost(pictures.read_table(schemas.PICTURE_FILES))
            if pictures
            else LivePictureHost(self._client)
        )

    def _scorer(self, model: Location, pictures: Location | None) -> Scorer:
        return Scorer(load_model(model), self._host(pictures))

    def _examples(
        self, profiles: DataFrame, pictures: Location | None, model: Location
    ) -> training.TrainingSet:
        return training.TrainingSet.prepare(
            profiles, self._host(pictures), load_base_model(model)
        ).require_examples()


def _get_trigger(once: bool, seconds: float = 0) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if once else processing_time_trigger(seconds)


def _read_vector_lines(source: Location) -> DataFrame:
    return (
        source.read_table(schemas.VECTOR_LINES)
        if source.path.endswith(".parquet")
        else read_numbered_lines(source)
    )


def _load_vocabulary(source: Location, dimension: int) -> DataFrame:
    if VersionedOutput(source).exist():
        return vectors.load_vocabulary(source)
    return materialize(
        vocabulary.read_vocabulary(_read_vector_lines(source), dimension)
    )


class _PathArgument(str):
    """A path argument that is converted to a `Location` once the SparkSession is available."""


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "list[str]": {"nargs": "+"},
    "Location": {"type": _PathArgument},
    "Pairs": {"type": _parse_key_value, "action": "append", "metavar": "KEY=VALUE"},
}


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")]
        if parameter.default is parameter.empty:
            parser.add_argument(name, metavar=name.upper(), **kwargs)
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
            )
    group = parser.add_argument_group("general options")
    for option in fields(Settings):
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[option.type.removesuffix(" | None")]
        group.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=option.default,
            **option.metadata,
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="profilemill", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(CliCommands).items():
        if not name.startswith("_"):
            summary = command.__doc__.splitlines()[0]
            subparser = subcommands.add_parser(
                name.replace("_", "-"), help=summary, description=command.__doc__
            )
            subparser.set_defaults(command=command)
            _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("profilemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command = arguments.pop("command")
    settings = Settings(
        **{option.name: arguments.pop(option.name) for option in fields(Settings)}
    )
    kwargs = {
        name: Location(spark, value) if isinstance(value, _PathArgument) else value
        for name, value in arguments.items()
    }
    command(CliCommands(spark, settings), **kwargs)
