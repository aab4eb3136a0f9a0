"""Builders for a small edge-case dataset. All data, including the corrupted text, is synthetic."""

import copy
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilemill import schemas
from profilemill.sources.tables import TABLE_SCHEMAS
from tests.support.pictures import encode_png, make_noise_image
from tests.support.rows import at, edit, message, uuid

NAMES = [
    "Ada",
    " ada ",
    "BO",
    "Émile",
    "Жанна",
    "Cy",
    "Dee",
    "",
    None,
    'a "quoted"\nname \\ 🌿',
    "Nobody",
]
GENDERS = ["male", "female", "male", "female", "MALE", " male", "other", "", "  ", None]
ADDRESSES = [
    "1 Elm RoadAvon, North, Freeland",
    "2 OakBry, South, Ålland",
    "no country",
    "ends, ",
    "a, b,c",
    "",
    None,
]
DATES = [
    "2020-02-29T01:00:00Z",
    "2021-02-29",
    "0000-01-01",
    "1582-10-10",
    " 2020-01-01",
    "2020-1-1",
    "",
    None,
]


def document(number=1, **overrides):
    """Build a complete profile document. `name__first=x` sets a nested key, and a value of `...` removes it."""
    profile = {
        "gender": "female",
        "name": {"title": "Dr", "first": "Ada", "last": "Example"},
        "location": {
            "street": {"number": 12, "name": "Elm Road"},
            "city": "Avon",
            "state": "North",
            "country": "Freeland",
            "postcode": 4711,
        },
        "email": "ada@example.com",
        "login": {"uuid": uuid(number), "username": "ada"},
        "dob": {"date": "1990-01-01"},
        "registered": {"date": "2020-01-01"},
        "phone": "555-0100",
        "picture": {"medium": "rgb"},
    }
    for path, value in overrides.items():
        *parents, leaf = path.split("__")
        parent = profile
        for name in parents:
            parent = parent[name]
        if value is ...:
            del parent[leaf]
        else:
            parent[leaf] = copy.deepcopy(value)
    return profile


def page(*documents):
    return json.dumps({"results": documents, "info": {"page": 1}})


def responses(bodies):
    return [
        {
            "request_id": request_id,
            "run_id": request_id // 10,
            "requested_at": at(request_id * 7 % 5 * 600),
            "http_status": (200, 500, None)[request_id % 3],
            "elapsed_ms": (
                None if request_id % 10 == 3 or request_id >= 20 else 50 + request_id
            ),
            "body": body,
        }
        for request_id, body in enumerate(bodies)
    ]


def _api_responses():
    return responses(
        [
            page(document(1)),
            page(document(1)),
            page(document(1, login__uuid=uuid(1).upper(), phone=None)),
            page(
                document(2, location__postcode="04711"),
                document(3, email=...),
                7,
                None,
                document(4),
            ),
            page(
                document(
                    5,
                    location__city=None,
                    location__street__number=None,
                    location__postcode=None,
                )
            ),
            page(
                document(
                    6,
                    name__first='say "hi"\n\\ 🌿',
                    phone=[1, 2],
                    gender=False,
                    location__postcode={"z": 1},
                )
            ),
            page(document(7, login__uuid=None)),
            page(document(8, login__uuid="not-a-uuid", location__postcode=12.5)),
            page(document(9, name=None, location__street="text")),
            page(document(10, phone=..., Phone="1")),
            page(document(11, picture=json.dumps({"medium": "x"}))),
            page(json.dumps(document(12)), document(13)),
            page(None),
            page(),
            json.dumps({"results": document(14)}),
            json.dumps({"error": "try later"}),
            json.dumps([{"results": [document(15)]}]),
            page(document(16))[:-1],
            page(document(17, phone=None)).partition("null")[0] + "nu",
            *("<html>Bad gateway</html>", "404 Not Found", "42", "null", "", " ", None),
        ]
    )


def _picture_files():
    palette = make_noise_image(1, 200, seed=1)[0]
    indices = make_noise_image(9, 11, 1) % 200
    valid_png = encode_png(make_noise_image(20, 20))
    payloads = {
        "rgb": valid_png,
        "rgba": encode_png(make_noise_image(17, 31, 4)),
        "grey": encode_png(make_noise_image(30, 12, 1), filters=(4, 3)),
        "grey_alpha": encode_png(make_noise_image(8, 8, 2), filters=(3, 2)),
        "palette": encode_png(indices, palette=palette),
        "palette_as_rgb": encode_png(palette[indices[..., 0]], filters=(2,)),
        "dot": encode_png(make_noise_image(1, 1)),
        "line": encode_png(make_noise_image(1, 40)),
        "tall": encode_png(make_noise_image(470, 5)),
        "input_sized": encode_png(make_noise_image(224, 224), filters=(0,)),
        **{
            f"plain{shade}": encode_png(np.full((6, 7, 3), shade, np.uint8))
            for shade in (0, 60, 200, 255)
        },
        "unused": encode_png(make_noise_image(3, 3)),
        "cut": valid_png[:-13],
        "no_end": valid_png[:-12],
        "html": b"<html>Not found</html>",
        "empty": b"",
        "null": None,
    }
    return [
        {"url": url, "http_status": (200, 404, None)[i % 3], "payload": payload}
        for i, (url, payload) in enumerate(payloads.items())
    ]


def _fields(rng, urls):
    base_email = f"{rng.randrange(9)}@example.com"
    return {
        "firstname": rng.choice(NAMES),
        "lastname": rng.choice(["Example", "x" * 3000, None]),
        "gender": rng.choice(GENDERS),
        "address": rng.choice(ADDRESSES),
        "postcode": rng.choice(["04711", "", None]),
        "email": rng.choice([None, " ", "7", f"É{base_email} ", f"é{base_email}"]),
        "username": None,
        "registrationdate": rng.choice(DATES),
        "phone": rng.choice(
            [
                None,
                "none",
                "7",
                f"(555) 01{rng.randrange(12)}",
                f"555-01{rng.randrange(12)}",
            ]
        ),
        "picture": rng.choice(urls),
    }


def _profile_messages(rng, urls):
    edge_case_values = [
        *(
            None,
            b"",
            b"ping",
            b"42",
            b"null",
            b"{}",
            b'{"id": null}',
            b'{"id": ""}',
            b'{"id": 7, "picture": "rgb"}',
        ),
        json.dumps([{"id": uuid(1)}]).encode(),
        json.dumps({"id": uuid(1), "gender": None}).encode()[:-3],
        {"ID": uuid(1), "picture": "grey", 'a "key" ': 1.5},
        {"id": uuid(2) + "\n"},
        {"id": " " + uuid(2)},
        {
            "id": uuid(3).upper(),
            "postcode": 4711,
            "phone": [1, 2],
            "username": {"a": True},
            "prediction": "male",
        },
        f'{{"id": "x", "id": "{uuid(4)}", "email": 1, "email": "last"}}'.encode(),
        f'{{"id": "{uuid(5)}", "lastname": "?x"}}'.encode().replace(b"?", b"\xff"),
        {
            "id": uuid(1),
            "firstname": "Ada",
            "lastname": "Example",
            "gender": "female",
            "picture": "rgb",
        }
        | {
            "address": "12 Elm RoadAvon, North, Freeland",
            "postcode": 4711,
            "email": "ada@example.com",
        }
        | {"username": "ada", "registrationdate": "2020-01-01", "phone": "555-0100"},
    ]
    hot_key_versions = [{"id": uuid(0), **_fields(rng, urls)} for _ in range(2)]
    values = edge_case_values + rng.choices(hot_key_versions, weights=(3, 1), k=250)
    values += [
        {"id": uuid(rng.randrange(20, 90)), **_fields(rng, urls)} for _ in range(130)
    ]
    rng.shuffle(values)
    offsets = [*sorted(rng.sample(range(440), len(values) - 2)), 1 << 40, (1 << 62) + 1]
    return [
        message(offset, value, rng.randrange(300) * 10)
        for offset, value in zip(offsets, values)
    ]


def _random_target_id(rng):
    valid_id = uuid(rng.randrange(70))
    return rng.choice(
        [
            valid_id,
            valid_id,
            valid_id,
            valid_id.upper(),
            uuid(0),
            uuid(0),
            valid_id + " ",
            "junk",
            None,
        ]
    )


def _edit_requests(rng, urls):
    requests = []
    for i in range(80):
        op = rng.choice(
            ["insert", "update", "update", "update", "delete", "delete", "Update"]
        )
        form = (
            {
                "id": uuid(1),
                "prediction": rng.choice(["male", None]),
                **_fields(rng, urls),
            }
            if i % 7
            else {}
        )
        requests.append(
            edit(i << 55, op, _random_target_id(rng), rng.randrange(30) * 100, **form)
        )
    return requests + requests[::9]


def _message_repairs(messages):
    rng = random.Random(1)
    offsets = [None, -1, *(row["msg_offset"] for row in messages)]
    values = [
        {"id": uuid(n).upper(), "email": "repaired"} for n in (0, 25, *range(300, 309))
    ]
    values += [None, b"{", {"id": "bad"}]
    repairs = [
        {
            "repair_id": i,
            "msg_offset": offset,
            "new_value": message(0, rng.choice(values))["msg_value"],
        }
        for i, offset in enumerate([*offsets, *rng.choices(offsets, k=40)])
    ]
    return repairs + repairs[::5]


def _vector_lines():
    random_vectors = np.random.default_rng(0).normal(size=(40, 25)).round(3)
    words = [
        "ada",
        "bo",
        "émile",
        "жанна",
        "cy",
        "Ada",
        '"',
        "null",
        "7",
        "🌿",
        *(f"w{n}" for n in range(30)),
    ]
    ones = " 1" * 24
    lines = [
        f"ada{ones} oops",
        *(
            " ".join([word, *map(str, vector)])
            for word, vector in zip(words, random_vectors)
        ),
    ]
    lines += [f"twin{i:02d}{ones} 1" for i in range(13, 0, -1)]
    lines += [
        f"scaled{' 4' * 25}",
        f"dee{' 0' * 24} -0.0",
        f"bo{ones} 2",
        f"padded{ones} 3 \t\r",
        f"short{ones}",
    ]
    lines += [
        "",
        " \t",
        f"{ones} 1",
        "alone",
        f"gap {ones}",
        f"long{ones} 1 1",
        f"tab\t1{ones}",
    ]
    numeric_tokens = [
        "nan",
        "inf",
        "0,5",
        "1f",
        "0x1p3",
        "1e39",
        "1e",
        "-",
        "1.2.3",
        "\t1",
        "٣",
        "+.5",
        "5.",
        "1E-50",
        "3e38",
    ]
    lines += [f"n{i}{ones} {token}" for i, token in enumerate(numeric_tokens)]
    return [{"line_no": 3 * i, "line_text": line} for i, line in enumerate(lines)]


def _model_layers():
    rng = np.random.default_rng(0)
    shapes = {"backbone": (32, 32, 3, 64), "hidden": (64, 1024), "output": (1024, 1)}
    kernels = {
        name: rng.normal(size=shape) / np.sqrt(np.prod(shape[:-1]))
        for name, shape in shapes.items()
    }
    # The output bias is chosen so that the test images score on both sides of the classification threshold.
    biases = {"backbone": [0.1] * 64, "hidden": [0.1] * 1024, "output": [-0.275]}
    return [
        {
            "layer": name,
            "shape": kernel.shape,
            "kernel": kernel.ravel().tolist(),
            "bias": biases[name],
        }
        for name, kernel in kernels.items()
    ]


def _embeddings():
    valid = np.random.default_rng(0).normal(size=(8, 64)).tolist()
    invalid = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [last] for last in (None, float("nan"), float("-inf"))),
    ]
    return [
        {"vec_id": i, "embedding": vector}
        for i, vector in enumerate([*valid[:4], *invalid, *valid[4:]])
    ]


def write_table(path, schema, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def write_edge_case_tables(output_dir):
    rng, files = random.Random(0), _picture_files()
    urls = (
        [row["url"] for row in files if row["url"] != "unused"]
        + ["rgb"] * 4
        + ["RGB", " rgb", "", None]
    )
    predictions = [None, None, "", " ", "typed"]
    lookups = [
        {
            "request_id": i,
            "target_id": _random_target_id(rng),
            "received_at": at(rng.randrange(-5, 310) * 10),
        }
        for i in range(150)
    ]
    words = [
        "ada",
        "ada",
        "ADA",
        " ada",
        "dee",
        "twin13",
        "twin01",
        "scaled",
        '"',
        "null",
        "",
        None,
        "n11",
        "short",
    ]
    tables = {
        "api_responses": _api_responses(),
        "profile_messages": _profile_messages(rng, urls),
        "stored_profiles": [
            {"id": uuid(i), "prediction": rng.choice(predictions), **_fields(rng, urls)}
            for i in range(60)
        ],
        "edit_requests": _edit_requests(rng, urls),
        "lookup_requests": lookups + lookups[::7],
        "picture_files": files,
        "score_requests": [
            {"request_id": i, "url": url} for i, url in enumerate(urls * 2)
        ],
        "embeddings": _embeddings(),
        "vector_lines": _vector_lines(),
        "word_queries": [{"query_id": i, "word": word} for i, word in enumerate(words)],
        "model_layers": _model_layers(),
    }
    tables["message_repairs"] = _message_repairs(tables["profile_messages"])
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(
            output_dir / f"{name}.parquet",
            TABLE_SCHEMAS.get(name, schemas.MODEL_LAYERS),
            rows,
        )
