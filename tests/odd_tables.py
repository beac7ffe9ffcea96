"""Generate edge-case versions of the small sample tables, within their data contracts.

All corrupt values in this file are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stillroom.sources.tables import TABLES

NAN, INFINITY = float("nan"), float("inf")
NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)

NUMBERS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -3.7,
    0.4,
    670.0,
    1000.0,
    2.0**31,
    2.0**31 - 0.5,
    2.0**63,
    1e300,
]
STATUSES = [None, "OK", "ok ", "error", ""]
CAPTIONS = [
    None,
    "",
    " \t padded \r\n",
    'two\nlines, "quoted" \\ ${env:HOME}',
    "e\u0301\U0001f600",
    "\uffee",
]
RUN_IDS = ["", "_hidden", "a/b=c", "100%41 [x]*", "é+資料", "1e3", "NULL"]
TAGS = [
    *(
        None,
        "",
        "null",
        "{}",
        '["a", 1]',
        '["a", null]',
        '["a",]',
        "['a']",
        '["a"] x',
        '[["a"]]',
        '["\t"]',
    ),
    *(
        ' [ "wide" , "wide" ] ',
        '["\\u0077ide"]',
        '["a", "b", "c", "a"]',
        '["", "WIDE", "it\'s"]',
        '["a", "b"]',
    ),
]
SCORES = [
    *(
        None,
        "",
        "[]",
        '{"a": "0.5"}',
        '{"a": NaN}',
        '{"a": null}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": .5}',
        '{"a": 1}}',
    ),
    *(
        '{"a": 7, "b": 0.15, "a": 0.5}',
        '{"a": 0.5, "a": -1}',
        '{"": 1, "b": 1E0, "c": 15e-2}',
        '{"wide": 1.5}',
    ),
    '{"\\u00e9": 0.3, "é": 0.4, "\\ud83d\\ude00": 0.2, "\\uffee": 0.2}',
]
JSON_BODIES = [
    "[]",
    "null",
    '{"total_images": 1, "ok_count": 1} trailing',
    '{"total_images": 1, "ok_count": 1}, {"a": 1}',
    "{'total_images': 1, 'ok_count': 1}",
    '{"total_images": 1.0, "ok_count": 1, "config_hash": 5, "timestamp": "2025-03-09T12:00:00"}',
    '{"total_images": "1", "ok_count": true, "timestamp": "2025-03-09T13:00:00+01:00", "model_name": null}',
    '{"total_images": 99999999999999999999, "ok_count": 0, "timestamp": "2025-03-09T12:00:00Z"}',
    '{"total_images": 3, "total_images": 0, "ok_count": 0, "timestamp": "2025-02-30T12:00:00Z"}',
    '{"total_images": -1, "ok_count": 1e1, "config_hash": "", "timestamp": "2025-03-01T01:02:03.5-0330"}',
    "{}",
]
SETTINGS = [None, "{", "NaN", '{"b": 1.50, "a": [1E2, {"z": "é", "y": -0}]}']
FILE_NAMES = [
    "bare.PNG",
    "/top.jpg",
    "/raw/.png",
    "/raw/..png",
    "/raw/x.png/y",
    "/raw//a\nb.tif",
    "/raw/a.png\n",
]
TIMES = [
    NOON,
    NOON + timedelta(hours=1),
    NOON - timedelta(hours=1, microseconds=1),
    NOON + timedelta(hours=2),
]

# (width, height, byte count)
SHAPES = [
    (1, 1, 3),
    (1, 5, 15),
    (5, 1, 15),
    (2, 2, 12),
    (-1, -1, 3),
    (0, 0, 0),
    (2, 2, 13),
    (None, 1, 3),
]
SHAPES += [(2**31 - 1, 2**31 - 1, 3)]

# Rows that share a key must be exact duplicates. Only the preprocessing manifests never contain duplicates.
TABLE_KEYS = {
    "prep_manifests": ("run_id", "source_path"),
    "tagged_manifests": ("run_id", "source_path"),
    "dataset_rows": ("source_path", "versioned_at"),
    "caption_outputs": ("output_id",),
    "tag_outputs": ("output_id",),
}


def write(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Write a copy of every table with edge-case values injected."""
    rng = random.Random(seed)
    source_tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    for corrupt in (_corrupt_manifests, _corrupt_vectors, _corrupt_files):
        corrupt(tables, rng)
    for name, key_columns in TABLE_KEYS.items():
        rows = list(
            {
                tuple(row[column] for column in key_columns): row
                for row in tables[name]
            }.values()
        )
        tables[name] = rows + rng.sample(
            rows, 0 if name == "prep_manifests" else len(rows) // 5
        )
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            target_dir / f"{name}.parquet",
        )


def _inject_values(
    rows: list[dict], rng: random.Random, **values_by_column: list
) -> None:
    """Overwrite each given column in about a third of the rows, cycling through the supplied values."""
    for column, values in values_by_column.items():
        for row, value in zip(rng.sample(rows, len(rows) // 3), cycle(values)):
            row[column] = value


def _corrupt_manifests(tables: dict[str, list[dict]], rng: random.Random) -> None:
    preprocessed, tagged, published, captions, tags = (
        tables[name] for name in TABLE_KEYS
    )
    hot_key_row = next(row for row in preprocessed if row["status"] == "ok").copy()
    hashes = [hot_key_row["image_hash"]] * 4 + [None, "", hot_key_row["source_path"]]
    paths = [row["source_path"] for row in tagged[:6]] + ["/raw//x.png", "raw/a/b.png"]
    for rows in (preprocessed, tagged, published):
        _inject_values(
            rows,
            rng,
            status=STATUSES,
            error=[None],
            image_hash=hashes,
            image_id=[hot_key_row["image_id"], None],
        )
        _inject_values(
            rows,
            rng,
            original_width=NUMBERS,
            original_height=NUMBERS,
            processing_duration_ms=NUMBERS,
        )
    for rows in (preprocessed, tagged):
        _inject_values(
            rows,
            rng,
            run_id=RUN_IDS,
            processed_width=NUMBERS,
            processed_height=NUMBERS,
            file_size_bytes=NUMBERS,
        )
    for rows in (tagged, published):
        _inject_values(
            rows,
            rng,
            source_path=paths,
            caption=CAPTIONS,
            tags=TAGS,
            tag_scores=SCORES,
            pipeline_version=[None],
        )
    _inject_values(
        preprocessed, rng, processed_path=[hot_key_row["processed_path"], None]
    )
    write_times = [NOON] + [NOON - timedelta(days=30)] * 9
    _inject_values(
        published,
        rng,
        run_id=[None, None, "007", *RUN_IDS[:3]],
        versioned_at=write_times,
    )
    _inject_values(
        captions,
        rng,
        caption=CAPTIONS,
        batch_ms=[None, -7],
        finished_at=TIMES,
        image_id=[hot_key_row["image_id"]],
    )
    _inject_values(
        tags,
        rng,
        tags=TAGS,
        tag_scores=SCORES,
        finished_at=TIMES,
        image_id=[hot_key_row["image_id"]],
    )


def _corrupt_vectors(tables: dict[str, list[dict]], rng: random.Random) -> None:
    vector = tables["label_vectors"][0]["embedding"]
    zero_vector = [0.0] * 64
    invalid_vectors = [
        None,
        [],
        vector[:63],
        [*vector, 1.0],
        *([first, *vector[1:]] for first in (None, NAN, INFINITY)),
    ]
    embeddings = [*invalid_vectors, zero_vector] + [vector] * 14
    _inject_values(
        tables["image_vectors"],
        rng,
        embedding=embeddings,
        reviewed_label=[None, "Harbour", "harbour"],
    )
    label_template = {"vocabulary": "base", "parent_id": None, "embedding": vector}
    tables["label_vectors"] += [
        label_template | {"label_id": -2, "label": "no vector", "embedding": []},
        label_template | {"label_id": -1, "label": "it's \\ ${x}"},
        label_template | {"label_id": 100, "label": "it's \\ ${x}"},
        label_template
        | {
            "label_id": 101,
            "label": "square_like",
            "embedding": [2 * x for x in vector],
        },
        label_template | {"label_id": 102, "label": "zero", "embedding": zero_vector},
        label_template
        | {"label_id": 103, "label": "childless", "vocabulary": "coarse"},
        label_template
        | {
            "label_id": 104,
            "label": "zero",
            "vocabulary": "search",
            "embedding": zero_vector,
        },
    ]


def _corrupt_files(tables: dict[str, list[dict]], rng: random.Random) -> None:
    raw_files, stored_files, requests = (
        tables["raw_files"],
        tables["stored_files"],
        tables["run_requests"],
    )
    raw_files += [
        raw_files[0] | {"path": path, "modified_at": NOON} for path in FILE_NAMES
    ]
    raw_files += [
        row | {"path": f"/raw/{i}/same.jpg"} for i, row in enumerate(raw_files[:9])
    ]
    _inject_values(stored_files, rng, content=[b"", stored_files[0]["content"]])
    stored_files += [
        row | {"path": f"/left/{i}"} for i, row in enumerate(stored_files[:3] * 5)
    ]
    _inject_values(
        requests,
        rng,
        raw_images_dir=["", "/", "/raw//", "/ra_", None],
        requested_at=TIMES,
        settings=SETTINGS,
    )
    for i, body in enumerate(JSON_BODIES):
        requests.append({"request_id": f"odd{i}", "requested_at": NOON})
        tables["lineage_files"].append(
            {"run_id": f"odd{i}", "modified_at": NOON, "body": body}
        )
    tables["decoded_images"] += [
        {
            "source_path": f"odd{i}",
            "run_id": run_id,
            "width": width,
            "height": height,
            "pixels": rng.randbytes(length),
        }
        for i, ((width, height, length), run_id) in enumerate(
            zip(SHAPES, cycle(RUN_IDS))
        )
    ]
