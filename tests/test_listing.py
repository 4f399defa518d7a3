"""Tests for file manifests and the directory listing streaming source."""

import json
import os
import time
import tracemalloc

import pytest

from matchcast.sources import landing, manifest
from matchcast.sources.manifest import WorkerFolder, list_files
from matchcast.streaming import listing
from matchcast.streaming.features import SourceIngest
from tests.samples import make_goal_document, create_landing_data
from tests.support import get_file_mtimes, collect_sorted_rows

SECONDS_PER_HOUR = 3600


def write(folder, name, text="x", age=0):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)
    os.utime(folder / name, 2 * (time.time() - age,))


def test_distributes_listing_of_large_tree_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "FOLDERS_PER_TASK", 2)
    monkeypatch.setattr(manifest, "NAMES_PER_BATCH", 3)
    sizes = {f"{n % 5}/{n % 3}/{n % 2}/{n}.json": n for n in range(60)} | {"top": 1}
    for name in (*sizes, "_SUCCESS", "0/.1.json.crc", "1/_temporary/0/part.csv"):
        write(tmp_path, name, "x" * sizes.get(name, 0))
    manifest_df = list_files(spark, str(tmp_path))
    assert collect_sorted_rows(manifest_df.select("path", "size")) == sorted(
        sizes.items()
    )
    assert (
        len(manifest_df.inputFiles()) > 3
        and list_files(spark, str(tmp_path), "absent").isEmpty()
    )


def test_distributes_size_lookups_in_large_folder_across_tasks(
    spark, tmp_path, monkeypatch
):
    for i in range(90):
        write(tmp_path, f"wide/{i}" + "/inner" * (i % 9 == 0), "x" * i, age=i)
    single_task_df = list_files(spark, str(tmp_path))
    monkeypatch.setattr(manifest, "SIZES_PER_TASK", 4)
    multi_task_df = list_files(spark, str(tmp_path))
    assert (
        collect_sorted_rows(multi_task_df) == collect_sorted_rows(single_task_df)
        and multi_task_df.count() == 90
    )
    assert (
        len(single_task_df.inputFiles()) == 1 and len(multi_task_df.inputFiles()) > 10
    )

    folder = WorkerFolder(tmp_path.as_uri())
    assert (
        sum(entry.size == manifest.UNSIZED for entry in folder.entries("wide", 4)) >= 76
    )
    assert [entry.path for entry in folder.described(["wide/gone", "wide/1"])] == [
        "wide/1"
    ]


def test_lists_flat_folder_with_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i:0100}").touch()
    folder = WorkerFolder(tmp_path.as_uri())
    tracemalloc.start()
    count, (_, peak_bytes) = (
        sum(1 for _ in folder.entries("")),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert count == 5000 and peak_bytes < 5000 * 100 / 10


def test_object_store_listing_matches_local_scan(tmp_path):
    write(tmp_path, "inner/a", "abc")
    write(tmp_path, "b", "")
    folder = WorkerFolder(tmp_path.as_uri())
    assert sorted(folder._list(folder.root)) == sorted(folder._scan(folder.root))


def test_scan_reads_only_manifest_files_in_bounded_partitions(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(manifest, "BYTES_PER_BATCH", 50_000)
    configure({"spark.sql.files.maxPartitionBytes": "400k"})
    contents = {f"{i}.json": str(i % 10) * 40_000 for i in range(80)}
    for name, text in contents.items():
        write(tmp_path, name, text)
    files_df = landing.read_folder(spark, str(tmp_path))
    write(tmp_path, "after_the_listing.json")
    assert dict(files_df.collect()) == contents
    assert landing.repartition_files(files_df).rdd.getNumPartitions() >= 20
    assert not any(str(tmp_path) in name for name in files_df.inputFiles())


@pytest.fixture
def tick(tmp_path):
    """Return a function that polls the listing source for paths emitted since the last call.

    The function returns None if the offset is unchanged, meaning no micro-batch would start.
    """
    options = {
        "uri": tmp_path.as_uri(),
        "sections": json.dumps(["a", "b"]),
        "relist_seconds": SECONDS_PER_HOUR,
    }
    reader = listing.ListingReader(options)
    offsets = [reader.initialOffset()]

    def poll():
        offsets.append(reader.latestOffset())
        if offsets[-1] == offsets[-2]:
            return None
        batches = (
            batch
            for partition in reader.partitions(*offsets[-2:])
            for batch in reader.read(partition)
        )
        return {path for batch in batches for path in batch["path"].to_pylist()}

    return poll


def test_emits_only_time_buckets_with_new_backdated_or_rewritten_files(tmp_path, tick):
    file_ages = {f"a/{i % 2}/{i}": i * SECONDS_PER_HOUR for i in range(1, 40)}
    for name, age in file_ages.items():
        write(tmp_path, name, age=age)
    assert tick() == file_ages.keys() and tick() is None
    write(tmp_path, "b/new")
    write(tmp_path, "elsewhere/new")
    write(tmp_path, "a/backdated", age=60.5 * SECONDS_PER_HOUR)
    assert tick() == {"b/new", "a/backdated"}
    write(tmp_path, "a/1/7", "rewritten")
    assert tick() == {"a/1/7"} and tick() is None


def test_relists_large_folder_only_on_mtime_change_or_relist_interval(
    tmp_path, tick, monkeypatch
):
    monkeypatch.setattr(listing, "LARGE_FOLDER", 5)
    for i in range(1, 7):
        write(tmp_path, f"a/{i}", age=i * SECONDS_PER_HOUR)
    os.utime(tmp_path / "a", (1, 1))
    assert len(tick()) == 6
    write(tmp_path, "a/1", "in place", age=10 * SECONDS_PER_HOUR)
    assert tick() is None
    write(tmp_path, "a/new", age=20 * SECONDS_PER_HOUR)
    os.utime(tmp_path / "a", (2, 2))
    assert tick() == {"a/1", "a/new"}

    write(tmp_path, "a/2", "in place", age=30 * SECONDS_PER_HOUR)
    relist_time = time.time() + SECONDS_PER_HOUR
    assert tick() is None
    monkeypatch.setattr(time, "time", lambda: relist_time)
    assert tick() == {"a/2"}


def test_idle_triggers_do_not_start_micro_batches(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    job = SourceIngest(spark, f"{tmp_path}/out")
    landing.unpack(
        create_landing_data(spark, {"source/events/1.json": make_goal_document()}),
        data_dir,
    )
    query = job.follow_folder(data_dir, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        mtimes_before = get_file_mtimes(tmp_path / "out")
        time.sleep(1)
        assert get_file_mtimes(tmp_path / "out") == mtimes_before
        landing.unpack(
            create_landing_data(spark, {"source/events/2.json": make_goal_document()}),
            data_dir,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.matches()) == [
        (1, "unlisted_match", 1),
        (2, "unlisted_match", 1),
    ]
