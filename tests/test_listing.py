"""Tests for distributed file listing and reading, checked against the files on disk."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from stationload.sources import landing, listing
from tests.compare import collect_sorted


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def test_lists_visible_files_with_size_and_contents(spark, tmp_path):
    names = ["top", "a b/é%20#?.json", "a b/x=1/[c]*/deep.gz", "b/same", "c/same"]
    visible = {name: bytes(range(i * 50)) for i, name in enumerate(names)}
    hidden = dict.fromkeys(
        ["_SUCCESS", "b/.lock", "_old/file", "c/big._COPYING_"], b"x"
    )
    folder = write_files(tmp_path / "the folder", visible | hidden)
    Path(folder, "vacant").mkdir()
    actual = collect_sorted(
        landing.read_folder(spark, folder), "file_path", "size_bytes", "file_bytes"
    )
    assert actual == sorted(
        (name, len(content), content) for name, content in visible.items()
    )
    assert landing.read_folder(spark, f"{folder}/vacant").collect() == []
    with pytest.raises(FileNotFoundError, match="no folder"):
        listing.list_files(spark, f"{folder}/absent")


def test_opens_only_files_needed_by_query(spark, tmp_path):
    files_df = landing.read_folder(
        spark, write_files(tmp_path, {"a.xlsx": b"aa", "b.xlsx": b"b"})
    )
    (tmp_path / "b.xlsx").unlink()
    assert collect_sorted(landing.build_inventory(files_df), "size_mb") == [
        (1e-6,),
        (2e-6,),
    ]
    assert collect_sorted(files_df.where("size_bytes > 1"), "file_bytes") == [(b"aa",)]


def test_partitions_are_balanced_by_bytes_despite_folder_skew(spark, tmp_path):
    rng = random.Random(0)
    sizes = {f"{min(i, 30)}/{i}": rng.choice([0, 10, 10, 50_000]) for i in range(600)}
    folder = write_files(tmp_path, {path: bytes(size) for path, size in sizes.items()})
    files_df = listing.with_contents(
        listing.list_files(spark, folder), folder, max_bytes=1_000_000
    )
    files_pdf = files_df.select(
        spark_partition_id().alias("task"), "size_bytes"
    ).toPandas()
    task_bytes = (
        (files_pdf.size_bytes + listing.FILE_OPEN_COST_BYTES)
        .groupby(files_pdf.task)
        .sum()
    )
    assert (
        len(files_pdf) == 600 and len(task_bytes) == task_bytes.sum() // 1_000_000 + 1
    )
    assert list(task_bytes)[:-1] == pytest.approx(
        [1_000_000] * (len(task_bytes) - 1), abs=70_000
    )
