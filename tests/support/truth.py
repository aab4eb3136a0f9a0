"""Expected results for a directory of input tables, computed row by row in plain Python."""

import hashlib
import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from profilemill.schemas import EDITABLE_FIELDS, INGEST_FIELDS, PROFILE_FIELDS
from tests.support import pictures


def is_uuid(text):
    return bool(
        re.fullmatch(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", text or "")
    )


def encode_gender_label(gender):
    return None if gender is None else int(gender.lower() == "male")


def parse_value(value):
    try:
        document = json.loads((value or b"").decode(errors="replace"))
    except ValueError:
        document = None
    fields = {
        name: document.get(name) if isinstance(document, dict) else None
        for name in INGEST_FIELDS
    }
    return {
        name: (
            field
            if field is None or isinstance(field, str)
            else json.dumps(field, separators=(",", ":"))
        )
        for name, field in fields.items()
    }


def replay(stored_profiles, writes):
    """Apply parsed messages and edit requests in order. Inserted rows are keyed by `new:<request_id>`."""
    table = {
        row["id"]: {name: row.get(name) for name in EDITABLE_FIELDS}
        for row in stored_profiles
    }
    for write in writes:
        if "op" not in write:
            table.setdefault(write["id"], {"prediction": None}).update(
                {name: write[name] for name in PROFILE_FIELDS}
            )
            continue
        form = {name: (write["form"] or {}).get(name) or "" for name in EDITABLE_FIELDS}
        if write["op"] == "insert":
            table[f"new:{write['request_id']}"] = form
        elif write["op"] == "update" and is_uuid(write["target_id"]):
            table[write["target_id"].lower()] = form
        elif write["op"] == "delete" and is_uuid(write["target_id"]):
            table.pop(write["target_id"].lower(), None)
    return table


def by_time(write):
    if "op" in write:
        return write["received_at"], 1, write["request_id"]
    return write["sent_at"], 0, write["msg_offset"]


def cross_entropy(labels, probabilities):
    y = np.array(labels)
    p = np.clip(probabilities, 1e-7, 1 - 1e-7)
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


class GroundTruth:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return pq.read_table(Path(self.data_dir) / f"{name}.parquet").to_pylist()

    @cached_property
    def profiles(self):
        return {row["id"]: row for row in self.table("stored_profiles")}

    @cached_property
    def messages(self):
        rows = sorted(self.table("profile_messages"), key=lambda row: row["msg_offset"])
        return [row | parse_value(row["msg_value"]) for row in rows]

    @cached_property
    def valid_messages(self):
        return [
            row | {"id": row["id"].lower()}
            for row in self.messages
            if is_uuid(row["id"])
        ]

    @cached_property
    def last_messages(self):
        return {row["id"]: row for row in self.valid_messages}

    @cached_property
    def files(self):
        return {row["url"]: row for row in self.table("picture_files")}

    @cached_property
    def decoded(self):
        return {
            url: image
            for url, row in self.files.items()
            if (image := pictures.decode_png(row["payload"]))
        }

    @cached_property
    def rgb(self):
        return {
            url: pictures.to_rgb(pixels) for url, (_, pixels) in self.decoded.items()
        }

    def error(self, url):
        if url is None:
            return "no_url"
        if self.files.get(url, {}).get("payload") is None:
            return "no_content"
        return None if url in self.decoded else "unreadable"

    @cached_property
    def layers(self):
        rows = self.table("model_layers")
        return {
            row["layer"]: (
                np.reshape(row["kernel"], row["shape"]),
                np.array(row["bias"]),
            )
            for row in rows
        }

    def feature_map(self, resized, scaling="unit"):
        kernel, bias = self.layers["backbone"]
        patches = pictures.scale(resized, scaling).reshape(7, 32, 7, 32, 3)
        return (np.tensordot(patches, kernel, ([1, 3, 4], [0, 1, 2])) + bias).clip(0, 6)

    @cached_property
    def features(self):
        return {
            url: self.feature_map(pictures.resize(rgb)).mean(axis=(0, 1))
            for url, rgb in self.rgb.items()
        }

    def head(self, features):
        (hidden_kernel, hidden_bias), (kernel, bias) = (
            self.layers["hidden"],
            self.layers["output"],
        )
        return 1 / (
            1
            + np.exp(
                -(
                    np.maximum(features @ hidden_kernel + hidden_bias, 0) @ kernel
                    + bias
                )[0]
            )
        )

    @cached_property
    def probabilities(self):
        return {url: self.head(features) for url, features in self.features.items()}

    @cached_property
    def mean_scaled_probabilities(self):
        feature_maps = (
            (url, self.feature_map(pictures.resize(rgb), "mean"))
            for url, rgb in self.rgb.items()
        )
        return {
            url: self.head(feature_map.mean(axis=(0, 1)))
            for url, feature_map in feature_maps
        }

    def predicted(self, url, probabilities=None):
        probability = (probabilities or self.probabilities).get(url)
        return (
            None if probability is None else "male" if probability >= 0.5 else "female"
        )

    def split(self, profiles):
        """Return labelled profiles sorted by ID hash, each with its position, train/validation split and label."""
        labelled = [row for row in profiles if row["gender"] is not None]
        ordered = sorted(
            labelled, key=lambda row: hashlib.md5(row["id"].encode()).hexdigest()
        )
        splits = [
            "train" if n < len(ordered) * 4 // 5 else "validation"
            for n in range(len(ordered))
        ]
        return [
            row
            | {
                "position": n + 1,
                "split": splits[n],
                "label": encode_gender_label(row["gender"]),
            }
            for n, row in enumerate(ordered)
        ]

    @cached_property
    def examples(self):
        return self.split(
            row for row in self.profiles.values() if row["picture"] in self.decoded
        )

    def scored(self, split):
        """Return the labels and predicted probabilities for the examples in the given split."""
        rows = [row for row in self.examples if row["split"] == split]
        return np.array([row["label"] for row in rows]), np.array(
            [self.probabilities[row["picture"]] for row in rows]
        )
