"""Test that sinks handle failed writes, reruns and special characters in names."""

import csv
import json
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from feedwarden.errors import PublishError
from feedwarden.plans.admissions.outputs import publish_deliveries, read_clean
from feedwarden.scratch import create_scratch_folder, transient_scratch
from feedwarden.sinks import named_files
from feedwarden.sinks.named_files import write_outputs
from feedwarden.sinks.partitions import replace_partitions
from feedwarden.sinks.reports import append_report
from feedwarden.sinks.snapshots import (
    NothingToPublishError,
    publish_area,
    take_snapshot,
)
from feedwarden.sinks.versioned import VersionedTable
from feedwarden.sources.folder import resolve_folder
from tests.rows import ADMISSION_RECORD_SPEC, create_df, values


def create_key_value_df(spark, **by_key: int):
    return spark.createDataFrame(
        pa.table({"key": list(by_key), "value": list(by_key.values())})
    )


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", expr("bigint(raise_error(key || ' broke'))")
    )


def test_partitions_are_overwritten_individually_and_only_on_success(spark, tmp_path):
    table_path = str(tmp_path)
    replace_partitions(create_key_value_df(spark, a=1, b=2), table_path, "key")
    replace_partitions(create_key_value_df(spark, b=3), table_path, "key")
    with pytest.raises(Exception, match="a broke"):
        replace_partitions(
            with_failing_column(create_key_value_df(spark, a=4)), table_path, "key"
        )
    assert values(spark.read.parquet(table_path), "key", "value") == [
        ("a", 1),
        ("b", 3),
    ]


def test_append_report_preserves_previous_runs(spark, tmp_path):
    append_report(create_key_value_df(spark, a=1), str(tmp_path))
    assert values(
        append_report(create_key_value_df(spark, b=2), str(tmp_path)), "key"
    ) == ["b"]
    assert values(spark.read.parquet(str(tmp_path)), "key") == ["a", "b"]


def create_versioned_table(spark, folder, **options) -> VersionedTable:
    location = str(folder / "odd [name]")
    return VersionedTable(
        spark, location, "key string, value bigint", ["key"], "key", **options
    )


def test_version_compaction_preserves_table_contents(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path, merge_every=2)
    expected = {}
    for version, (upsert_key, delete_key) in enumerate(
        ["ab", "bc", "ca", "dd", "ab", "ec", "bd"]
    ):
        for _ in range(1 + (version == 4)):
            table.write(
                version,
                create_key_value_df(spark, **{upsert_key: version}),
                create_key_value_df(spark, **{delete_key: 0}),
            )
        expected.pop(delete_key, None)
        expected[upsert_key] = version
        assert dict(table.read().collect()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_versioned_table_upserts_deletes_and_replays(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path)
    assert table.read().isEmpty() and table.change(0) is None
    table.write(0, create_key_value_df(spark, a=1, b=1, c=1))
    table.write(
        1,
        create_key_value_df(spark, a=2),
        replacing=create_key_value_df(spark, a=1, b=1),
    )
    table.write(2, create_key_value_df(spark, c=9, lost=9))
    table.write(2, create_key_value_df(spark, c=3))
    with pytest.raises(Exception, match="a broke"):
        table.write(3, with_failing_column(create_key_value_df(spark, a=4)))
    with pytest.raises(PublishError, match="neither repeats nor follows"):
        table.write(0, create_key_value_df(spark, a=5))

    assert table.next_version() == 3
    assert values(table.read(), "key", "value") == [("a", 2), ("c", 3)]
    assert values(table.read(before=1), "key") == ["a", "b", "c"]
    assert values(
        table.lookup(create_key_value_df(spark, b=0, c=0).select("key")), "value"
    ) == [3]


def test_compacted_files_are_range_partitioned_and_sorted_by_cluster(
    spark, tmp_path, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", ["id"], "id % 50", merge_every=2
    )
    for version in range(3):
        table.write(version, spark.range(version * 500, version * 500 + 500))
    clusters = (
        pq.read_table(path)["_cluster"].to_pylist()
        for path in tmp_path.glob("*merged/part*")
    )
    file_clusters = sorted(clusters)
    assert len(file_clusters) == 8 and sum(file_clusters, []) == sorted(
        i % 50 for i in range(1000)
    )


def test_each_output_is_one_sorted_file_regardless_of_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(named_files, "ROWS_PER_TASK", 3000)
    for size in (35_000, 3):
        row_counts = {"big": size, "small": 2, "none": 0}
        outputs_df = create_key_value_df(spark, **row_counts).selectExpr(
            "key", "key || '.csv' AS name", "'n' AS header", "value AS row_count"
        )
        lines_df = spark.range(size - 1, -3, -1).selectExpr(
            "if(id < 0, 'small', 'big') AS key",
            "id AS position",
            "string(if(id < 0, id + 2, id)) AS line",
        )
        manifest_df = write_outputs(outputs_df, lines_df, "key", str(tmp_path))
        assert dict(manifest_df.collect()) == {
            f"{key}.csv": count for key, count in row_counts.items()
        }
        assert {
            path.stem: path.read_text().split("\n") for path in tmp_path.iterdir()
        } == {
            key: ["n", *map(str, range(count)), ""] for key, count in row_counts.items()
        }


@pytest.mark.parametrize("few_outputs", [0, 100])
def test_only_lines_matching_an_output_key_are_written(
    spark, tmp_path, monkeypatch, few_outputs
):
    monkeypatch.setattr(named_files, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(named_files, "_FEW_OUTPUTS", few_outputs)
    expected = {"big": range(400), "twice": [1, 1, 2], None: [7], "none": []}
    inputs = expected | {"big stray": range(500), "stray": [3]}
    outputs_df = spark.createDataFrame(
        [(key, f"{key}.csv", "n", len(rows)) for key, rows in expected.items()],
        "key string, name string, header string, row_count bigint",
    )
    lines_df = spark.createDataFrame(
        [
            (key, position, str(position))
            for key, rows in inputs.items()
            for position in reversed(rows)
        ],
        "key string, position bigint, line string",
    )
    manifest_df = write_outputs(outputs_df, lines_df, "key", str(tmp_path))
    assert dict(manifest_df.collect()) == {
        f"{key}.csv": len(rows) for key, rows in expected.items()
    }
    assert {path.stem: path.read_text().split() for path in tmp_path.iterdir()} == {
        str(key): ["n", *map(str, rows)] for key, rows in expected.items()
    }
    assert write_outputs(outputs_df.limit(0), lines_df, "key", str(tmp_path)).isEmpty()


def test_mirrored_files_match_reported_counts_for_large_delivery(spark, tmp_path):
    ids = expr("explode(sequence(1, 250000))")
    records = create_df(spark, ADMISSION_RECORD_SPEC, {}).withColumn("record_id", ids)
    unique_stay_columns = {
        "patient_id": expr("format_string('P%04d', record_id % 10000)"),
        "discharge_date": expr(
            "string(date_add('2025-03-04', int(record_id / 10000)))"
        ),
    }
    folders = (str(tmp_path / subdir) for subdir in ("output", "error", "mirror"))
    mirrored_df = publish_deliveries(
        records.repartition(4).withColumns(unique_stay_columns), *folders
    ).mirrored
    reported = dict(values(mirrored_df, "target_name", "row_count"))
    assert reported == {
        "march_clean.csv": 250_000,
        "march_invalid.csv": 0,
        "march_summary.json": 1,
    }
    assert {path.name for path in tmp_path.glob("mirror/*")} == set(reported)
    with open(tmp_path / "mirror/march_clean.csv", newline="") as clean_file:
        assert [int(row["record_id"]) for row in csv.DictReader(clean_file)] == list(
            range(1, 250_001)
        )
    summary = json.loads((tmp_path / "mirror/march_summary.json").read_text())
    assert summary["output_rows"] == 250_000


def test_special_characters_round_trip(spark, tmp_path):
    # Synthetic test data.
    names = ['a\0"b', 'a"\0"\0b', "a\0b", '"\0', 'a\\"b\\', "a,\r\nb\rc", "#a"]
    records = ({"patient_id": f"P000{i}", "name": name} for i, name in enumerate(names))
    publish_deliveries(
        create_df(spark, ADMISSION_RECORD_SPEC, *records),
        f"{tmp_path}/output",
        f"{tmp_path}/error",
    )
    assert values(read_clean(spark, f"{tmp_path}/output"), "name") == sorted(names)


def test_truncated_input_leaves_no_partial_file(spark, tmp_path):
    lines = {
        "name": ["a", None, "a", "b", None],
        "line": [b"n\n", b"1\n", b"\n", b"n\n", b"1\n"],
    }
    batch = pa.record_batch(lines | {"presorted": [None] * 5})
    folder = resolve_folder(spark, str(tmp_path))
    with pytest.raises(PublishError, match="broke off"):
        list(named_files._write_framed_files(folder, [batch[:1], batch[1:]]))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a": "n\n1\n"
    }


def test_failed_write_preserves_existing_file(spark, tmp_path):
    folder = resolve_folder(spark, str(tmp_path))
    folder.write("a.gz", b"old")
    with pytest.raises(RuntimeError), folder.create("a.gz") as stream:
        stream.write(b"half")
        raise RuntimeError
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a.gz": b"old"
    }
    with pytest.raises(ValueError, match="outside"):
        folder.write("../escaped", b"")


def test_snapshots_are_complete_ordered_and_immutable(spark, tmp_path):
    processed_dir, output_dir, store_dir = (
        str(tmp_path / subdir) for subdir in ("processed", "out put", "store")
    )
    snapshots = []
    for df in (
        create_key_value_df(spark, a=1, **{"b c%": 1}),
        create_key_value_df(spark, a=2),
    ):
        replace_partitions(df, processed_dir, "key")
        publish_area(spark, processed_dir, output_dir, "key")
        snapshots.append(take_snapshot(spark, output_dir, store_dir, "prefix"))
    assert snapshots[0] < snapshots[1] and Path(snapshots[1], "_SUCCESS").exists()
    assert [values(spark.read.parquet(path), "key", "value") for path in snapshots] == [
        [("a", 1), ("b c%", 1)],
        [("a", 2), ("b c%", 1)],
    ]


def test_only_changed_partitions_are_copied(spark, tmp_path):
    files_per_run = []
    for df in (
        create_key_value_df(spark, a=1, **{"007": 1}),
        create_key_value_df(spark, a=2),
    ):
        replace_partitions(df, f"{tmp_path}/processed", "key")
        publish_area(spark, f"{tmp_path}/processed", f"{tmp_path}/output", "key")
        files_per_run.append(set(tmp_path.glob("output/*/part*")))
    assert {path.parent.name for path in files_per_run[0] & files_per_run[1]} == {
        "key=007"
    }


def test_snapshot_supports_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    replace_partitions(
        create_key_value_df(spark, a=1), "viewfs://lake/data/output", "key"
    )
    snapshot = take_snapshot(
        spark, "viewfs://lake/data/output", "viewfs://lake/data/store", "x"
    )
    assert values(spark.read.parquet(snapshot), "value") == [1]


def test_snapshot_skips_when_disabled_and_raises_on_missing_output_or_failed_copy(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    invalid_store = tmp_path / "a file"
    assert take_snapshot(spark, output_dir, None, "prefix") is None
    with pytest.raises(NothingToPublishError):
        take_snapshot(spark, output_dir, str(tmp_path / "store"), "prefix")
    replace_partitions(create_key_value_df(spark, a=1), output_dir, "key")
    invalid_store.touch()
    with pytest.raises(PublishError, match="could not copy"):
        take_snapshot(spark, output_dir, str(invalid_store), "prefix")


def test_transient_scratch_removes_only_its_own_folders(spark):
    persistent_dir = Path(urlsplit(create_scratch_folder(spark, "lasting")).path)
    with transient_scratch(spark):
        transient_dir = Path(urlsplit(create_scratch_folder(spark, "passing")).path)
        assert transient_dir.exists()
    assert persistent_dir.exists() and not transient_dir.exists()
