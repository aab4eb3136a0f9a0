"""Tests for the classifier head, its optimizer, and model saving and loading."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from profilemill.functions.head import ClassifierHead, HeadTrainer
from profilemill.functions.model import InvalidModel, Model, OnnxBackbone
from profilemill.operators.scoring import Scorer, extract_picture_features
from profilemill.sources import model_store
from profilemill.sources.model_store import (
    model_to_layers,
    load_learner,
    load_model,
    model_from_layers,
    save_model,
)
from tests.support.onnx_graph import build_patch_model
from tests.support.rows import create_dataframe, collect_by_key, collect_sorted_tuples


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    head = ClassifierHead(rng.normal(size=5 * 4 + 1), inputs=3)
    features = rng.normal(size=(300, 3)) / 2
    labels = rng.integers(0, 2, 300)

    def compute_loss(weights):
        return ClassifierHead(weights, 3).measure(features, labels)[1]

    numerical_gradient = [
        (compute_loss(head.weights + step) - compute_loss(head.weights - step)) / 2e-6
        for step in np.eye(21) * 1e-6
    ]
    assert head.gradient(features, labels) == pytest.approx(
        numerical_gradient, rel=1e-5, abs=1e-5
    )


def test_head_initialization_is_glorot_uniform_and_deterministic():
    hidden_weights, hidden_bias, output_weights, output_bias = ClassifierHead.fresh(
        64, seed=3
    ).layers
    assert (
        hidden_weights.shape == (64, 1024)
        and not hidden_bias.any()
        and not output_bias.any()
    )
    assert np.abs(hidden_weights).max() == pytest.approx((6 / 1088) ** 0.5, rel=0.01)
    assert np.abs(output_weights).max() == pytest.approx((6 / 1025) ** 0.5, rel=0.01)
    assert np.array_equal(ClassifierHead.fresh(64, seed=3).layers[0], hidden_weights)


def test_head_probabilities_are_independent_of_batch_size():
    head = ClassifierHead.fresh(64, seed=0)
    features = np.random.default_rng(0).normal(size=(301, 64)).astype(np.float32)
    assert head.probabilities(features).tolist() == [
        head.probabilities(row[None])[0] for row in features
    ]


def test_feature_extraction_is_batched_and_consistent_across_batches(
    spark, scorer, truth
):
    class BatchSizeBackbone:
        def feature_maps(self, batch):
            return np.full((len(batch), 1, 1, 1), len(batch), np.float32)

    files_df = create_dataframe(
        spark, "payload binary", [truth.files["rgb"]] * 40
    ).coalesce(1)
    batch_sizes = collect_sorted_tuples(
        extract_picture_features(files_df, Model.untrained(BatchSizeBackbone())),
        "features",
    )
    assert batch_sizes == [([8],)] * 8 + [([32],)] * 32
    assert extract_picture_features(files_df, scorer.model).distinct().count() == 1


@pytest.mark.parametrize("scaling", ["unit", "mean"])
def test_fusing_scaling_into_backbone_preserves_features(scorer, scaling, monkeypatch):
    model = replace(scorer.model, scaling=scaling)
    batch = list(
        np.random.default_rng(0).uniform(0, 255, (3, 3, 224, 224)).astype(np.float32)
    )
    expected = model.features(batch)
    monkeypatch.delattr(Model, "feature_maps")
    assert model.fused_features(batch) == pytest.approx(expected, abs=1e-4)


def test_training_includes_final_partial_batch_and_converges():
    features = np.random.default_rng(0).normal(size=(120, 4)).astype(np.float32)
    labels = (features[:, 0] > 0).astype(np.int32)
    trainer = HeadTrainer.starting_from(ClassifierHead.fresh(4, seed=0))
    for _ in range(20):
        trainer.descend(features, labels, 32)
    assert trainer.steps == 80
    assert trainer.head.measure(features, labels)[2] >= 115


def test_save_model_overwrites_and_round_trips_exactly(scorer, truth, folder):
    save_model(Model.untrained(scorer.model.backbone), folder)
    save_model(replace(scorer.model, scaling="mean", input_size=64), folder)
    loaded = load_model(folder)
    assert (loaded.input_size, loaded.scaling) == (64, "mean")
    assert model_to_layers(loaded).to_pylist() == sorted(
        truth.table("model_layers"), key=lambda row: row["layer"]
    )


def test_training_state_is_saved_with_model(scorer, folder):
    trainer = HeadTrainer.starting_from(scorer.model.head.astype(np.float64), rate=0.5)
    trainer.step(np.ones_like(trainer.head.weights))
    save_model(scorer.model, folder, learner=trainer)
    loaded = load_learner(folder)
    assert np.array_equal(loaded.state, trainer.state) and (
        loaded.rate,
        loaded.steps,
    ) == (0.5, 1)


@pytest.mark.parametrize(
    ("layer", "change"),
    [
        ("hidden", {"layer": "other"}),
        ("output", {"layer": "hidden"}),
        ("hidden", {"shape": [64, 1000]}),
        ("hidden", {"kernel": None}),
        ("hidden", {"shape": [1, 1024], "kernel": [0.0] * 1024}),
        ("output", {"shape": [512, 2], "bias": [0.0, 0.0]}),
        ("output", {"bias": [float("nan")]}),
        ("backbone", {"shape": [3072, 64]}),
        ("backbone", {"shape": [64, 16, 3, 64]}),
        ("backbone", {"shape": [32, 16, 6, 64]}),
    ],
)
def test_rejects_missing_or_malformed_layer(scorer, layer, change):
    layers = model_to_layers(scorer.model)
    rows = [
        row | change if row["layer"] == layer else row for row in layers.to_pylist()
    ]
    with pytest.raises(InvalidModel):
        model_from_layers(pa.Table.from_pylist(rows, layers.schema))


def test_rejects_missing_or_oversized_model(scorer, folder, monkeypatch):
    with pytest.raises(InvalidModel, match="no model"):
        load_model(folder / "absent")
    save_model(scorer.model, folder)
    monkeypatch.setattr(model_store, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(InvalidModel, match="too large"):
        load_model(folder)


@pytest.mark.parametrize("channels_last", [True, False])
def test_onnx_backbone_matches_reference_scores(
    scorer, tables, truth, folder, channels_last
):
    pytest.importorskip("onnxruntime")
    onnx_backbone = OnnxBackbone(
        build_patch_model(scorer.model.backbone, channels_last)
    )
    assert Model.untrained(onnx_backbone).head.inputs == 64
    save_model(replace(scorer.model, backbone=onnx_backbone), folder)
    scored_df = Scorer(load_model(folder), scorer.host).score(
        tables.read("picture_files").select("url"), "url", "url"
    )
    probabilities = {
        url: row["probability"]
        for url, row in collect_by_key(scored_df.filter("error IS NULL"), "url").items()
    }
    assert probabilities == pytest.approx(truth.probabilities, abs=1e-4)
