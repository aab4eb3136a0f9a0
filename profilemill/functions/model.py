"""Image classifier used in Spark tasks: preprocessing settings, a frozen backbone and a classification head."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Protocol

import numpy as np

from profilemill.functions.decoding import Picture
from profilemill.functions.head import ClassifierHead
from profilemill.functions.pixels import SCALINGS, resize, to_planes

INPUT_SIZE = 224


class InvalidModel(ValueError):
    """Raised when model components are missing or incompatible."""


class Backbone(Protocol):
    def feature_maps(self, batch: Sequence[np.ndarray]) -> np.ndarray:
        """Return NHWC feature maps for a batch of scaled CHW images."""


@dataclass(frozen=True, eq=False)
class PatchBackbone:
    """A single convolution over non-overlapping patches, followed by ReLU6. The kernel layout is [y, x, in, out]."""

    kernel: np.ndarray
    bias: np.ndarray

    @cached_property
    def _kernel_slices(self) -> np.ndarray:
        # Several small matrix multiplications that fit in the CPU cache are twice as fast as one large one.
        height, _, channels, out_channels = self.kernel.shape
        num_slices = channels * (4 if height % 4 == 0 else 1)
        return self.kernel.transpose(2, 0, 1, 3).reshape(num_slices, -1, out_channels)

    def feature_maps(self, batch: Sequence[np.ndarray]) -> np.ndarray:
        return (
            np.stack([self._convolve(planes) for planes in batch]) + self.bias
        ).clip(0, 6)

    def after(self, scale: Callable[[np.ndarray], np.ndarray]) -> PatchBackbone:
        """Return a backbone for unscaled input, with the affine function `scale` fused into its kernel and bias."""
        offset = scale(np.zeros((3, 1, 1)))[..., 0]
        primaries = scale(np.eye(3)[..., None])[..., 0]
        kernel = (primaries - offset).T @ self.kernel
        bias = self.bias + (offset * self.kernel).sum(axis=(0, 1, 2))
        return PatchBackbone(kernel.astype(np.float32), bias.astype(np.float32))

    def _convolve(self, planes: np.ndarray) -> np.ndarray:
        height, width, channels, _ = self.kernel.shape
        rows = planes.shape[1] // height
        columns = planes.shape[2] // width
        num_slices = len(self._kernel_slices)
        patches = planes.reshape(
            channels, rows, num_slices // channels, -1, columns, width
        )
        patches = patches.transpose(0, 2, 1, 4, 3, 5).reshape(
            num_slices, rows * columns, -1
        )
        return (patches @ self._kernel_slices).sum(axis=0).reshape(rows, columns, -1)


@dataclass(frozen=True)
class OnnxBackbone:
    """A pretrained network without its classification head, such as MobileNetV2, as a serialized ONNX model.

    The input and first output are 4D tensors in NCHW or NHWC layout. If the model was exported with a fixed
    batch size, each batch is split into chunks of that size.
    """

    graph: bytes

    def feature_maps(self, batch: Sequence[np.ndarray]) -> np.ndarray:
        session = _onnx_session(self.graph)
        input_spec = session.get_inputs()[0]
        channels_last = input_spec.shape[1] != 3
        images = (
            np.stack(batch).transpose(0, 2, 3, 1) if channels_last else np.stack(batch)
        )
        step = (
            input_spec.shape[0] if isinstance(input_spec.shape[0], int) else len(batch)
        )
        chunks = (
            images.take(range(i, i + step), axis=0, mode="clip")
            for i in range(0, len(batch), step)
        )
        outputs = np.concatenate(
            [session.run(None, {input_spec.name: chunk})[0] for chunk in chunks]
        )[: len(batch)]
        return outputs if channels_last else outputs.transpose(0, 2, 3, 1)


@lru_cache(maxsize=2)
def _onnx_session(graph: bytes):
    """Return a session cached per Python worker. It is single-threaded because Spark runs one worker per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        graph, options, providers=["CPUExecutionProvider"]
    )


@dataclass(frozen=True, eq=False)
class Model:
    """An end-to-end classifier that maps an image to a probability. `scaling` is `unit` or `mean`."""

    backbone: Backbone
    head: ClassifierHead
    input_size: int = INPUT_SIZE
    scaling: str = "unit"

    @classmethod
    def untrained(
        cls, backbone: Backbone, input_size: int = INPUT_SIZE, scaling: str = "unit"
    ) -> Model:
        """Create a model with a newly initialized head sized to the backbone's output channels."""
        channels = backbone.feature_maps(
            [np.zeros((3, input_size, input_size), np.float32)]
        ).shape[3]
        return cls(
            backbone, ClassifierHead.fresh(channels, seed=0), input_size, scaling
        )

    def check(self) -> None:
        """Raise `InvalidModel` if the scaling is unknown or the input size, backbone and head are incompatible."""
        if self.scaling not in SCALINGS:
            raise InvalidModel(f"unknown scaling '{self.scaling}'")
        try:
            (features,) = self.features(
                [np.zeros((3, self.input_size, self.input_size), np.float32)]
            )
        except ValueError as error:
            raise InvalidModel(
                f"the backbone does not take RGB input of size {self.input_size}"
            ) from error
        if len(features) != self.head.inputs:
            raise InvalidModel(
                f"the backbone gives {len(features)} features, not {self.head.inputs}"
            )

    def resized(self, image: Picture) -> np.ndarray:
        """Resize an image to the model's input size and return unscaled RGB planes."""
        return resize(to_planes(image.rgb), self.input_size)

    def feature_maps(self, batch: Sequence[np.ndarray]) -> np.ndarray:
        """Scale a batch of resized images and return the backbone's feature maps."""
        return self.backbone.feature_maps(
            [SCALINGS[self.scaling](planes) for planes in batch]
        )

    def features(self, batch: Sequence[np.ndarray]) -> np.ndarray:
        """Return one feature vector per image, using global average pooling."""
        return self.feature_maps(batch).mean(axis=(1, 2))

    def fused_features(self, batch: Sequence[np.ndarray]) -> np.ndarray:
        """Compute `features` up to rounding error, skipping the scaling pass if it can be fused into the backbone."""
        return (
            self._fused.feature_maps(batch).mean(axis=(1, 2))
            if self._fused
            else self.features(batch)
        )

    @cached_property
    def _fused(self) -> PatchBackbone | None:
        return (
            self.backbone.after(SCALINGS[self.scaling])
            if isinstance(self.backbone, PatchBackbone)
            else None
        )

    @cached_property
    def _precise_head(self) -> ClassifierHead:
        return self.head.astype(np.float64)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return self._precise_head.probabilities(features)
