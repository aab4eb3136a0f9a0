"""Saving and loading image models.

A model directory holds numbered versions, and the latest is the active model. Each version consists of
`layers.parquet` (one row per layer), `settings.json` and, for an ONNX backbone, `backbone.onnx`.
"""

from __future__ import annotations

import hashlib
import io
import math
import pickle
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from profilemill import schemas
from profilemill.functions.head import ClassifierHead, HeadTrainer
from profilemill.functions.model import InvalidModel, Model, OnnxBackbone, PatchBackbone
from profilemill.sources.locations import Location, VersionedOutput

# Every executor gets a copy of the model, so larger models are rejected.
MAX_MODEL_BYTES = 512 << 20

_LAYER_ARROW_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "shape": pa.list_(pa.int32()),
        "kernel": pa.list_(pa.float32()),
        "bias": pa.list_(pa.float32()),
    }
)


def save_model(
    model: Model,
    folder: Location,
    *,
    label: str | None = None,
    learner: HeadTrainer | None = None,
    report: Mapping[str, object] | None = None,
) -> None:
    """Save `model` as the latest version in `folder`. Jobs loading an earlier version are unaffected.

    `learner` is the state needed to resume training, and `report` describes how the model was produced.
    """

    def write_artifacts(version_dir: Location) -> None:
        buffer = io.BytesIO()
        pq.write_table(model_to_layers(model), buffer, use_dictionary=False)
        (version_dir / "layers.parquet").write_bytes(buffer.getvalue())
        (version_dir / "settings.json").write_json(
            {"input_size": model.input_size, "scaling": model.scaling}
        )
        if isinstance(model.backbone, OnnxBackbone):
            (version_dir / "backbone.onnx").write_bytes(model.backbone.graph)
        if learner is not None:
            (version_dir / "learner.npz").write_bytes(learner.to_bytes())
        if report is not None:
            (version_dir / "report.json").write_json(report)

    VersionedOutput(folder).publish(write_artifacts, label)


def load_model(location: Location) -> Model:
    """Load a model from a model directory, or from a standalone Parquet table of layers with default settings.

    Raises `InvalidModel` if a layer is missing, has an invalid shape or contains non-finite weights.
    """
    versions = VersionedOutput(location)
    source = versions.latest() if versions.exist() else location
    _check_size(source)
    if source is location:
        return model_from_layers(location.read_table(schemas.MODEL_LAYERS).toArrow())
    layers = pq.ParquetFile(io.BytesIO((source / "layers.parquet").read_bytes())).read()
    onnx_file = source / "backbone.onnx"
    backbone = OnnxBackbone(onnx_file.read_bytes()) if onnx_file.exists() else None
    return model_from_layers(layers, backbone, **(source / "settings.json").read_json())


def load_base_model(location: Location) -> Model:
    """Load the model that supplies the backbone, from a pretrained `.onnx` file or any saved model."""
    if not location.path.endswith(".onnx"):
        return load_model(location)
    _check_size(location)
    return Model.untrained(OnnxBackbone(location.read_bytes()))


def _check_size(source: Location) -> None:
    if not source.exists():
        raise InvalidModel(f"there is no model at {source}")
    if source.size() > MAX_MODEL_BYTES:
        raise InvalidModel(
            f"the model at {source} is too large to send to every executor"
        )


def load_learner(folder: Location) -> HeadTrainer:
    """Load the training state saved with the latest model in `folder`."""
    return HeadTrainer.from_bytes(
        (VersionedOutput(folder).latest() / "learner.npz").read_bytes()
    )


def load_report(folder: Location) -> dict:
    """Load the report saved with the latest model in `folder`."""
    return (VersionedOutput(folder).latest() / "report.json").read_json()


def model_version(model: Model) -> str:
    """Return a short hash of everything that affects the model's output."""
    backbone_state = [
        value
        for name, value in vars(model.backbone).items()
        if not name.startswith("_")
    ]
    parts = (model.input_size, model.scaling, model.head.weights, *backbone_state)
    return hashlib.sha256(
        b"".join(pickle.dumps(part, protocol=4) for part in parts)
    ).hexdigest()[:16]


def model_to_layers(model: Model) -> pa.Table:
    """Serialize the model to one row per layer, with kernels flattened in row-major order."""
    hidden_kernel, hidden_bias, output_kernel, output_bias = model.head.astype(
        np.float32
    ).layers
    layers = {
        "hidden": (hidden_kernel, hidden_bias),
        "output": (output_kernel[:, None], output_bias),
    }
    if isinstance(model.backbone, PatchBackbone):
        layers = {"backbone": (model.backbone.kernel, model.backbone.bias), **layers}
    rows = [
        {"layer": name, "shape": kernel.shape, "kernel": kernel.ravel(), "bias": bias}
        for name, (kernel, bias) in layers.items()
    ]
    return pa.Table.from_pylist(rows, _LAYER_ARROW_SCHEMA)


def model_from_layers(
    layers: pa.Table, onnx_backbone: OnnxBackbone | None = None, **settings
) -> Model:
    """Build and validate a model. If given, `onnx_backbone` replaces the table's `backbone` layer."""
    backbone = onnx_backbone or PatchBackbone(
        *_read_layer(layers, "backbone", dimensions=4)
    )
    hidden_kernel, hidden_bias = _read_layer(layers, "hidden", dimensions=2)
    output_kernel, output_bias = _read_layer(layers, "output", dimensions=2)
    if output_kernel.shape != (hidden_kernel.shape[1], 1):
        raise InvalidModel("layer 'output' does not map the hidden units to one value")
    model = Model(
        backbone,
        ClassifierHead.of(hidden_kernel, hidden_bias, output_kernel, output_bias),
        **settings,
    )
    model.check()
    return model


def _read_layer(
    layers: pa.Table, name: str, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    layer_names = layers["layer"].to_pylist()
    if layer_names.count(name) != 1:
        raise InvalidModel(
            f"expected one layer '{name}', found {layer_names.count(name)}"
        )
    cells = [
        layers[column][layer_names.index(name)]
        for column in ("shape", "kernel", "bias")
    ]
    if not all(cell.is_valid for cell in cells):
        raise InvalidModel(f"layer '{name}' is incomplete")
    shape, kernel, bias = (cell.values.to_numpy(zero_copy_only=False) for cell in cells)
    if (
        len(shape) != dimensions
        or min(shape) < 1
        or (math.prod(shape), shape[-1]) != (len(kernel), len(bias))
    ):
        raise InvalidModel(
            f"layer '{name}' does not have the shape {shape.tolist()} or cannot have it"
        )
    if not (np.isfinite(kernel).all() and np.isfinite(bias).all()):
        raise InvalidModel(f"layer '{name}' has weights that are not finite")
    return kernel.reshape(shape), bias
