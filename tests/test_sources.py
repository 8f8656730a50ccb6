"""Tests for file, object and table storage: lossless round trips, reruns and partial failures."""

import csv
import io
import json
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from reelgauge.functions.times import HOUR
from reelgauge.session import get_object_store_settings
from reelgauge.sources import scratch
from reelgauge.sources.csv import parse_csv_bodies, read_csv, write_csv
from reelgauge.sources.files import Location, connect, s3_options
from reelgauge.sources.keyed import KeyedTable
from reelgauge.sources.objects import (
    _write_object_batches,
    list_objects,
    put_objects,
    with_content_types,
)
from reelgauge.sources.samples import SampleStore
from reelgauge.sources.tables import create_local_df, write_table
from reelgauge.sources.text import write_lines
from tests.support import NAN, at, collect_sorted_rows

# Synthetic fragments used to build edge-case strings.
FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "\0",
    "￿",
    "null",
    "😀",
]


def generate_edge_case_records(rng: Random, field_counts: list[int]) -> list[tuple]:
    return [
        tuple(
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))
            for _ in range(field_count)
        )
        for field_count in field_counts
    ]


def test_csv_file_round_trip_preserves_all_characters(spark, tmp_path):
    records = generate_edge_case_records(Random(1), [3] * 3000) + [(None, None, None)]
    write_csv(
        create_local_df(spark, [("old",) * 3], "a string, b string, c string"),
        str(tmp_path),
    )
    write_csv(
        create_local_df(spark, records, "a string, b string, c string"),
        str(tmp_path),
        200,
    )
    actual = read_csv(spark, str(tmp_path), "abc").collect()
    expected = [tuple(field or None for field in record) for record in records]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_parse_csv_bodies_preserves_all_characters(spark, line_end, quoting):
    rng = Random(2)
    records = generate_edge_case_records(
        rng, rng.choices([0, 1, 2, 3, 3, 3, 4], k=2000)
    )
    records.append(('"\n' * 100_000, "long", "field"))
    body = io.StringIO()
    csv.writer(body, lineterminator=line_end, quoting=quoting).writerows(
        ["abc", *records]
    )
    parsed_df = parse_csv_bodies(
        create_local_df(spark, [(body.getvalue(),)], "body string"), "abc"
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        (*[field or None for field in (*record, "", "")[:3]], len(record) != 3)
        for record in records
        if record
    ]


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    bodies_df = create_local_df(spark, [('a,b\n5" disk,x\nnext,y\n',)], "body string")
    parsed_df = parse_csv_bodies(bodies_df, "ab")
    assert collect_sorted_rows(parsed_df) == [
        ('5" disk', "x", False),
        ("next", "y", False),
    ]


def read_records_in_all_modes(
    spark, folder: Path, bodies: list[str], piece_lines: int
) -> list[Counter]:
    """Return a Counter of CSV records per read mode: in-memory, whole-file and chunked."""
    for index, body in enumerate(bodies):
        (folder / f"{index} é%20.csv").write_bytes(body.encode())
    bodies_df = create_local_df(
        spark, [(body.removeprefix("\ufeff"),) for body in bodies], "body string"
    )
    parsed_dfs = [
        parse_csv_bodies(bodies_df, "abc").drop("malformed"),
        read_csv(spark, str(folder), "abc"),
        read_csv(spark, str(folder), "abc", whole_bytes=0, piece_lines=piece_lines),
    ]
    return [Counter(map(tuple, df.collect())) for df in parsed_dfs]


def test_all_csv_read_modes_return_expected_rows(spark, tmp_path):
    mixed_newlines_csv = "a,b,c\r\n" + "1,lf,w\n" * 5 + "2,crlf,w\r\n" * 5
    quoted_csv = '\ufeff\n\na,b,c\n3,"x\r\ny",w\r\n4,"x" ,w\n\r\n5,5" disk,one\rtwo\n6,"open\n7\r'
    expected = {
        ("1", "lf", "w"): 5,
        ("2", "crlf", "w"): 5,
        ("3", "x\r\ny", "w"): 1,
        ("4", '"x" ', "w"): 1,
        ("5", '5" disk', "one\rtwo"): 1,
        ("6", '"open', None): 1,
        ("7", None, None): 1,
    }
    assert (
        read_records_in_all_modes(
            spark, tmp_path, [mixed_newlines_csv, quoted_csv, ""], piece_lines=1
        )
        == [expected] * 3
    )


def test_chunk_boundaries_do_not_change_csv_records(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = Random(3)
    bodies = ["".join(rng.choices(FRAGMENTS, k=size)) for size in (*range(30), 20_000)]
    in_memory, whole_file, chunked = read_records_in_all_modes(
        spark, tmp_path, bodies, piece_lines=3
    )
    assert in_memory == whole_file == chunked and in_memory.total() > 1000


def test_large_csv_file_is_split_across_tasks(spark, tmp_path, like_a_cluster):
    (tmp_path / "huge.csv").write_text(
        "a,b,c\n" + 'stray,5" disk,"two\nlines"\n' * 3000
    )
    df = read_csv(spark, str(tmp_path), "abc", whole_bytes=1000, piece_lines=101)
    # The chunks are already materialised. Delete the file to verify no task rereads it in full.
    (tmp_path / "huge.csv").unlink()
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == {
        ("stray", '5" disk', "two\nlines"): 3000
    }
    assert max(Counter(row["task"] for row in rows).values()) < 1000


@pytest.mark.parametrize("write", [write_table, write_csv, write_lines])
def test_writers_overwrite_previous_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    lines_df = create_local_df(spark, [("text",)], "line string")
    for _ in range(2):
        write(lines_df, str(tmp_path / "result"))
    assert len(list(tmp_path.glob("result/part-*"))) == 1
    (tmp_path / "notes.txt").write_text("precious")
    for wrong_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(lines_df, str(wrong_path))
    assert (tmp_path / "notes.txt").read_text() == "precious"


def objects(spark, bodies: dict):
    return create_local_df(
        spark, list(bodies.items()), "object_key string, body string"
    )


def test_put_objects_writes_exact_bytes_and_preserves_other_objects(spark, tmp_path):
    bodies = {
        "_SUCCESS": "",
        "a/b/c/d/.hidden.gz": "é\r\n",
        "a/kept": "old",
        "replaced": "old",
    }
    assert put_objects(objects(spark, bodies), str(tmp_path / "new")) == 4
    put_objects(objects(spark, {"replaced": "new!"}), str(tmp_path / "new"))
    expected = {
        key: body.encode() for key, body in (bodies | {"replaced": "new!"}).items()
    }
    assert {key: (tmp_path / "new" / key).read_bytes() for key in bodies} == expected
    assert {path.name for path in (tmp_path / "new").iterdir()} == {
        "_SUCCESS",
        "a",
        "replaced",
    }
    listing_df = list_objects(spark, str(tmp_path / "new"))
    assert dict(listing_df.collect()) == {
        key: len(body) for key, body in expected.items()
    }


def test_object_content_type_reflects_latest_put(spark, tmp_path):
    schema = "object_key string, content_type string, body string"
    for content_types in [("text/csv", "text/csv", None), (None, "", "text/plain")]:
        rows = [
            (key, content_type, "") for key, content_type in zip("abc", content_types)
        ]
        put_objects(create_local_df(spark, rows, schema), str(tmp_path))
    listing_df = with_content_types(list_objects(spark, str(tmp_path)), str(tmp_path))
    assert collect_sorted_rows(listing_df) == [
        ("a", 0, None),
        ("b", 0, ""),
        ("c", 0, "text/plain"),
    ]


def test_object_store_write_sends_content_type_header(monkeypatch):
    headers = {}

    def open_output_stream(path, compression, metadata):
        headers[path] = metadata
        return io.BytesIO()

    fake_store = SimpleNamespace(open_output_stream=open_output_stream)
    monkeypatch.setattr(
        "reelgauge.sources.objects.connect", lambda location: (fake_store, "bucket")
    )
    record_batch = pa.record_batch(
        {"object_key": ["a.csv"], "content_type": ["text/csv"], "body": [""]}
    )
    list(_write_object_batches(None, None, None, [record_batch]))
    assert headers["bucket/a.csv"] == {"Content-Type": "text/csv"}


def test_s3_client_uses_session_settings(monkeypatch):
    environment = {"AWS_ENDPOINT_URL": "store.invalid", "AWS_REGION": "north"}
    settings = get_object_store_settings(environment)
    options = s3_options(lambda name: settings.get(f"spark.hadoop.{name}"))
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict)
    client, path = connect(Location("s3a", "bucket", "/data/", options))
    assert path == "bucket/data"
    assert client == {
        "endpoint_override": "store.invalid",
        "region": "north",
        "scheme": "https",
        "force_virtual_addressing": True,
    }
    http_settings = {
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
    }
    assert s3_options(http_settings.get) == {
        "scheme": "http",
        "force_virtual_addressing": False,
    }


@pytest.mark.parametrize("key", ["../escape", "file/below-a-file"])
def test_unwritable_object_key_fails_job(spark, tmp_path, key):
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "file").touch()
    with pytest.raises(PySparkException):
        put_objects(objects(spark, {key: "body"}), str(tmp_path / "store"))
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["file", "store"]


def make_keyed_table(spark, path: Path, **options) -> KeyedTable:
    schema = "k string, ts timestamp_ntz, v int"
    return KeyedTable(spark, str(path), schema, ["k"], ["ts"], **options)


def batch(spark, *rows):
    timestamped_rows = [(key, at(second), value) for key, second, value in rows]
    return create_local_df(spark, timestamped_rows, "k string, ts timestamp_ntz, v int")


@pytest.mark.parametrize(
    "options", [{}, {"fan_in": 2}, {"file_format": "json", "fan_in": 1}]
)
def test_upsert_keeps_latest_row_regardless_of_order(spark, tmp_path, options):
    newer_df = batch(spark, ("a", 2.000001, None), (None, 2, 5))
    older_df = batch(spark, ("a", 2, 1), (None, 1, 1), ("", 1, 1))
    assert make_keyed_table(spark, tmp_path, **options).read().isEmpty()
    for df in (newer_df, older_df, newer_df, older_df):
        make_keyed_table(spark, tmp_path, **options).upsert(df)
    stored_rows = collect_sorted_rows(
        make_keyed_table(spark, tmp_path, **options).read()
    )
    assert stored_rows == [(None, at(2), 5), ("", at(1), 1), ("a", at(2.000001), None)]


def test_parts_are_compacted_and_read_shuffles_only_changed_keys(
    spark, tmp_path, largest_task
):
    table = make_keyed_table(spark, tmp_path, fan_in=3)
    table.upsert(batch(spark, *[(str(key), 0, 0) for key in range(5000)]))
    part_counts = []
    for second in range(1, 7):
        table.upsert(batch(spark, ("7", second, second), (f"new-{second}", second, 1)))
        part_counts.append(len(table.files.parts()))
    assert part_counts == [2, 1, 2, 3, 2, 3]
    assert tuple(table.read().agg(count("*"), F.sum("v")).first()) == (5006, 12)
    assert largest_task(table.read().collect) < 20


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, file_format="json", fan_in=1)
    table.upsert(batch(spark, ("a", 1, 1)))
    failing_df = (
        batch(spark, ("a", 2, 2)).repartition(2).withColumn("v", col("k").cast("int"))
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_sorted_rows(
        make_keyed_table(spark, tmp_path, file_format="json").read()
    ) == [("a", at(1), 1)]
    files = (tmp_path / table.files.parts()[0]).glob("*.json")
    assert json.loads("".join(file.read_text() for file in files))["v"] == 1


def test_table_instance_deletes_only_its_own_files(spark, tmp_path):
    previous_table = make_keyed_table(spark, tmp_path, fan_in=1)
    previous_table.upsert(batch(spark, ("a", 0, 0)))
    existing_part = tmp_path / previous_table.files.parts()[0]
    table = make_keyed_table(spark, tmp_path, fan_in=1)
    for second in range(1, 5):
        table.upsert(batch(spark, ("a", second, second)))
    assert existing_part.exists() and len(list(tmp_path.glob("data-*"))) == 3
    assert table.files.unused() == [
        f"{tmp_path}/_version-000000000001",
        str(existing_part),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 1, 2, 0, 2)])
def test_sample_store_enforces_retention_regardless_of_order(spark, tmp_path, order):
    schema = "label string, ts timestamp_ntz, value double"
    hours = [[0, 3.5, 4 - 1e-9, 4, 4], [4, 5, 9], [14, 13, 9.5, 1]]
    store = SampleStore(spark, str(tmp_path), schema, retention=10 * HOUR, max_parts=2)
    for index in order:
        store.merge(
            create_local_df(
                spark, [(None, at(h * 3600), NAN) for h in hours[index]], schema
            )
        )
    assert collect_sorted_rows(store.read().select("ts")) == [
        (at(h * 3600),) for h in (4, 5, 9, 9.5, 13, 14)
    ]


def test_materialise_writes_to_configured_scratch_folder(spark):
    folder = scratch.get_shared_folder(spark).removeprefix("file://")
    assert folder in scratch.materialise(spark.range(3), "rows").inputFiles()[0]


def test_release_accepts_only_tables_materialised_by_current_run(spark):
    materialised_df = scratch.materialise(spark.range(3), "rows")
    folder = Path(materialised_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(str(folder)))
    assert folder.exists()
    scratch.release(materialised_df)
    assert not folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"


def test_object_store_settings_exclude_credentials():
    # These are dummy credentials for the test.
    environment = {
        "AWS_ENDPOINT_URL": "https://store.invalid",
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    settings = get_object_store_settings(environment)
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "https://store.invalid"
    assert "made-up" not in repr(settings)
    assert get_object_store_settings({}) == {}
