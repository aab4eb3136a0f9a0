"""Model inference on pictures and feature vectors. URLs are deduplicated so each is scored only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilemill.functions.arrays import as_matrix
from profilemill.functions.decoding import Picture
from profilemill.functions.draws import augmentation_draws
from profilemill.functions.head import ClassifierHead
from profilemill.functions.labels import predicted_class
from profilemill.functions.model import Model
from profilemill.functions.pixels import Rotator, zoom
from profilemill.operators.messages import filter_valid_ids
from profilemill.operators.pictures import (
    attach_pictures,
    fetch_linked_payloads,
    map_pictures,
    filter_readable,
)
from profilemill.runtime import map_batches, get_or_create_broadcast
from profilemill.sources.picture_hosts import PictureHost

SCORE_COLUMNS = ("probability", "predicted_gender", "error")

# Augmentation parameters that leave a picture unchanged.
NO_AUGMENTATION = {"flip_x": False, "flip_y": False, "angle": 0.0, "factor": 1.0}


@dataclass(frozen=True)
class Scorer:
    """Scores pictures fetched from `host` using `model`."""

    model: Model
    host: PictureHost

    def describe(self, df: DataFrame, url_col: str = "picture") -> DataFrame:
        """Return `url, features, probability, error` for each referenced picture available on the host."""

        def score_batch(model: Model, batch: list[np.ndarray]) -> Iterable[tuple]:
            features = model.features(batch)
            return zip(features, model.probabilities(features))

        files = fetch_linked_payloads(df, self.host, url_col)
        return _run_model(
            files, self.model, score_batch, "features array<float>, probability double"
        )

    def score(self, df: DataFrame, row_key: str, url_col: str = "picture") -> DataFrame:
        """Add `SCORE_COLUMNS`. Rows that fail scoring are kept with only `error` set. Reads `df` twice."""
        scored = attach_pictures(
            df, self.describe(df, url_col).drop("features"), row_key, url_col
        )
        labeled = scored.withColumn(
            "predicted_gender", predicted_class(F.col("probability"))
        )
        return labeled.select(*df.columns, *SCORE_COLUMNS)


def _resize_for_model(model: Model, picture: Picture) -> Iterable[tuple]:
    return [(model.resized(picture),)]


def _extract_pooled_features(model: Model, batch: list[np.ndarray]) -> Iterable[tuple]:
    return zip(model.features(batch))


def _run_model(
    files: DataFrame,
    model: Model,
    infer: Callable[[Model, list[np.ndarray]], Iterable[tuple]],
    output_schema: str,
    preprocess: Callable[..., Iterable[tuple]] = _resize_for_model,
    argument_cols: Sequence[str] = (),
) -> DataFrame:
    """Run `map_pictures` with the model as each callback's first argument, broadcasting it once across calls."""
    bc_model = get_or_create_broadcast(files.sparkSession, model)
    return map_pictures(
        files,
        lambda *args: preprocess(bc_model.value, *args),
        output_schema,
        argument_cols,
        lambda batch: infer(bc_model.value, batch),
    )


def feature_maps(files: DataFrame, model: Model) -> DataFrame:
    """Return each readable picture's backbone output as `shape, feature_map`, flattened in HWC order."""

    def extract_feature_maps(model: Model, batch: list[np.ndarray]) -> Iterable[tuple]:
        return (
            (feature_map.shape, feature_map.ravel())
            for feature_map in model.feature_maps(batch)
        )

    return filter_readable(
        _run_model(
            files,
            model,
            extract_feature_maps,
            "shape array<int>, feature_map array<float>",
        )
    )


def pool_feature_maps(df: DataFrame) -> DataFrame:
    """Apply global average pooling to stored feature maps, replacing `shape` and `feature_map` with `features`."""
    spatial_size = F.col("shape")[0] * F.col("shape")[1]
    num_channels = F.col("shape")[2]

    def average_channel(channel: Column) -> Column:
        indices = F.sequence(channel, spatial_size * num_channels - 1, num_channels)
        return (
            F.aggregate(
                indices,
                F.lit(0.0),
                lambda acc, index: acc + F.col("feature_map")[index],
            )
            / spatial_size
        )

    features = F.transform(
        F.sequence(F.lit(0), num_channels - 1), average_channel
    ).cast("array<float>")
    return df.withColumn("features", features).drop("shape", "feature_map")


def extract_picture_features(files: DataFrame, model: Model) -> DataFrame:
    """Return `source_height, source_width, features, error`, where `features` holds the backbone's channel means."""

    def preprocess(model: Model, picture: Picture):
        yield *picture.pixels.shape[:2], model.resized(picture)

    return _run_model(
        files,
        model,
        _extract_pooled_features,
        "source_height int, source_width int, features array<float>",
        preprocess,
    )


def extract_augmented_features(
    files: DataFrame, model: Model, key_col: str, epochs: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return `epoch`, the augmentation parameters and `features` per epoch for each row with a readable `payload`.

    The resized picture is flipped, rotated and zoomed using parameters sampled for the row's `key_col`. It is
    decoded and resized once, then reused across epochs and consecutive rows with the same picture.
    """

    def sample_params(epoch: Column) -> Column:
        params = augmentation_draws(seed, epoch, F.col(key_col))
        return F.struct(
            epoch.alias("epoch"),
            *[params[name].alias(name) for name in NO_AUGMENTATION],
        )

    def augment(model: Model, picture: Picture, epoch_params: list[dict]):
        rotator = _build_rotator(model, picture)
        for params in epoch_params:
            rotated = rotator.turn(params["angle"], params["flip_x"], params["flip_y"])
            yield *params.values(), zoom(rotated, params["factor"])

    def extract_features(model: Model, batch: list[np.ndarray]) -> Iterable[tuple]:
        return zip(model.fused_features(batch))

    output_schema = "epoch int, flip_x boolean, flip_y boolean, angle double, factor double, features array<float>"
    files_with_params = files.withColumn(
        "_draws", F.transform(F.lit(list(epochs)), sample_params)
    )
    return filter_readable(
        _run_model(
            files_with_params,
            model,
            extract_features,
            output_schema,
            augment,
            ["_draws"],
        )
    )


@lru_cache(maxsize=1)
def _build_rotator(model: Model, picture: Picture) -> Rotator:
    return Rotator(model.resized(picture))


def apply_head(
    df: DataFrame, head: ClassifierHead, features_col: str = "features"
) -> DataFrame:
    """Replace `features_col` with `probability`, which is null unless the vector is finite and the expected length."""
    head = head.astype(np.float64)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_indices = np.flatnonzero(
                pc.list_value_length(batch[features_col]).fill_null(0).to_numpy()
                == head.inputs
            )
            matrix = as_matrix(batch[features_col].take(valid_indices), head.inputs)
            is_finite = np.isfinite(matrix).all(axis=1)
            probabilities = np.full(len(batch), np.nan)
            probabilities[valid_indices[is_finite]] = head.probabilities(
                matrix[is_finite]
            )
            yield batch.append_column(
                "probability", pa.array(probabilities, from_pandas=True)
            ).drop_columns(features_col)

    return map_batches(
        df,
        score_batches,
        StructType(list(df.drop(features_col).schema)).add("probability", "double"),
    )


def compare_scalings(files: DataFrame, profiles: DataFrame, model: Model) -> DataFrame:
    """Compare each readable picture's predicted class under `unit` and `mean` scaling, and count its profiles."""

    def score_batch(model: Model, batch: list[np.ndarray]) -> Iterable[tuple]:
        return zip(
            *(
                model.probabilities(replace(model, scaling=name).features(batch))
                for name in ("unit", "mean")
            )
        )

    labels = filter_readable(
        _run_model(
            files.select("url", "payload"),
            model,
            score_batch,
            "unit double, mean double",
        )
    ).select(
        "url",
        predicted_class(F.col("unit")).alias("unit_label"),
        predicted_class(F.col("mean")).alias("mean_label"),
    )
    profile_counts = profiles.groupBy(F.col("picture").alias("url")).count()
    return labels.join(profile_counts, "url", "left").selectExpr(
        "url",
        "unit_label",
        "mean_label",
        "unit_label = mean_label AS agree",
        "coalesce(count, 0) AS profiles",
    )


def reconcile_scores(profiles: DataFrame, score_log: DataFrame) -> DataFrame:
    """Return the scored message count, failure count and latest result for each stored profile."""
    score_stats = (
        filter_valid_ids(score_log)
        .groupBy("id")
        .agg(
            F.count("*").alias("score_rows"),
            F.count("error").alias("failed_rows"),
            F.max("msg_offset").alias("msg_offset"),
            F.max_by("predicted_gender", "msg_offset").alias("predicted_gender"),
        )
    )
    return (
        profiles.select("id", "picture")
        .join(score_stats, "id", "left")
        .fillna(0, ["score_rows", "failed_rows"])
    )
