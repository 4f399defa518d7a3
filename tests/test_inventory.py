"""Tests for reading a data folder from a stored inventory instead of a directory listing."""

from datetime import datetime

import pytest

from matchcast.cli import main
from matchcast.queries import landing_sql
from matchcast.sources import landing, storage
from matchcast.sources.inventory import read_inventory, write_inventory
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)
S3_COLUMNS = (
    "bucket string, key string, size long, last_modified_date timestamp, "
    "is_latest boolean, is_delete_marker boolean"
)


def stored(spark, tmp_path, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/inventory")
    return f"{tmp_path}/inventory"


def test_keeps_only_current_data_files_from_versioned_bucket(
    spark, tmp_path, monkeypatch
):
    # The bucket is fake and is never accessed.
    monkeypatch.setattr(storage, "exists", lambda *_: True)
    monkeypatch.setattr(
        storage, "qualified_uri", lambda *_: "s3a://example/match%20data"
    )
    non_data_paths = [
        "a/",
        "a//b",
        "../up",
        "_SUCCESS",
        "a/.1.json.crc",
        "a/_temporary/0/part.csv",
    ]
    rows = [
        ("example", "match data/a/1.json", 5, EARLY, False, False),
        *2 * [("example", "match data/a/1.json", 7, LATE, True, False)],
        ("example", "match data/a/deleted", 3, EARLY, True, False),
        ("example", "match data/a/deleted", None, LATE, True, True),
        ("example", "match data/.hidden/_é.crc", 0, EARLY, None, None),
        ("example", "match data 2/a/2.json", 1, EARLY, True, False),
        ("other", "match data/a/3.json", 1, EARLY, True, False),
        ("example", None, 1, EARLY, True, False),
        *(
            ("example", f"match data/{name}", 1, EARLY, True, False)
            for name in non_data_paths
        ),
    ]
    inventory_path = stored(spark, tmp_path, rows, S3_COLUMNS)
    expected = [(".hidden/_é.crc", 0, EARLY), ("a/1.json", 7, LATE)]
    assert (
        collect_sorted_rows(read_inventory(spark, inventory_path, "folder")) == expected
    )
    assert (
        collect_sorted_rows(read_inventory(spark, inventory_path, "folder", below="a"))
        == expected[1:]
    )


def test_stale_inventory_omits_new_files_and_reads_deleted_files_as_null(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name in ("kept", "new"):
        (data_dir / name).write_text(name)
    rows = [
        (f"{data_dir}/{name}".lstrip("/"), 4, "2024-01-01T00:00:00Z")
        for name in ("kept", "gone")
    ]
    inventory_path = stored(
        spark, tmp_path, rows, "name string, size long, updated string"
    )
    files_df = landing.read_folder(spark, str(data_dir), inventory=inventory_path)
    assert dict(files_df.collect()) == {"kept": "kept", "gone": None}
    with pytest.raises(Exception, match="FileNotFoundError"):
        landing.read_manifest_files(
            read_inventory(spark, inventory_path, str(data_dir)), str(data_dir)
        ).collect()


def test_rejects_invalid_paths(spark, tmp_path):
    inventory_path = stored(
        spark, tmp_path, [("elsewhere/a", 1)], "key string, size long"
    )
    with pytest.raises(FileNotFoundError, match="names no file"):
        read_inventory(spark, inventory_path, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_inventory(spark, inventory_path, f"{tmp_path}/absent")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        write_inventory(spark, f"{tmp_path}/absent", f"{tmp_path}/new")
    with pytest.raises(FileExistsError):
        write_inventory(spark, str(tmp_path), inventory_path)
    with pytest.raises(ValueError, match="is no inventory"):
        read_inventory(
            spark, stored(spark, tmp_path / "a", [(1,)], "size long"), str(tmp_path)
        )
    with pytest.raises(ValueError, match="takes no inventory"):
        landing.read_landing(spark, "packed.parquet", inventory_path)


def test_audit_with_inventory_skips_directory_listing(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def run_cli(command):
        assert main(command.split(), spark) == 0

    data_dir, inventory_path, reports_dir = (
        tmp_path / name for name in ("data", "inventory", "reports")
    )
    run_cli(f"unpack --data {tiny_tables}/landed_files.parquet --output {data_dir}")
    run_cli(f"list-files --data {data_dir} --output {inventory_path}")
    monkeypatch.delattr(landing, "list_files")
    run_cli(
        f"audit --data {data_dir} --reports {reports_dir} --inventory {inventory_path}"
    )
    audit_df = spark.read.parquet(f"{reports_dir}/file_audit")
    assert_same_rows(audit_df, run_sql(landing_sql.FILE_AUDIT, tiny_tables))
