"""Tests for listing, reading and writing directory trees on a real filesystem."""

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stillroom.core import storage
from stillroom.sources.files import _walk_folders, list_files, write_files
from tests.helpers import collect_by_key
from tests.pictures import make_files_df

IMAGE_PATHS = [
    "a.JPG",
    "_b.png",
    ".c.png",
    "_x/.y/d e+%20#?.webp",
    "1/2/3/4/5/été:1.tif",
    "set.png/f.bmp",
]
NON_IMAGE_PATHS = [".png", "a.png.bak", "1/notes.txt"]


def test_lists_all_files_recursively_over_multiple_passes(spark, tmp_path, as_if_large):
    names = IMAGE_PATHS + NON_IMAGE_PATHS + [f"wide/{i}/x.txt" for i in range(9)]
    for size, name in enumerate(names):
        storage.write_file(str(tmp_path / name), bytes(size))
    (tmp_path / "1" / "loop").symlink_to(tmp_path)
    listing = collect_by_key(list_files(spark, str(tmp_path)), "path")
    assert {path: row["length"] for path, row in listing.items()} == {
        str(tmp_path / n): i for i, n in enumerate(names)
    }


def test_lists_flat_directory_in_bounded_batches(tmp_path):
    for i in range(25):
        (tmp_path / str(i)).touch()
    batches = _walk_folders(
        iter([pa.record_batch({"path": [str(tmp_path)]})]), budget=10
    )
    assert list(map(len, batches)) == [10, 10, 5]


def test_write_files_is_idempotent(spark, tmp_path):
    result_df = write_files(
        make_files_df(
            spark, {f"{tmp_path}/a/b.gz": b"one", f"{tmp_path}/skipped": None}
        )
    )
    for _ in range(2):
        assert sorted(row.written for row in result_df.collect()) == [False, True]
    assert {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == {"b.gz": b"one"}


def test_failed_write_raises_and_leaves_no_partial_files(spark, tmp_path):
    (tmp_path / "taken" / "inner").mkdir(parents=True)
    with pytest.raises(PythonException):
        write_files(make_files_df(spark, {f"{tmp_path}/taken": b"x"})).collect()
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
