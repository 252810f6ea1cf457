"""Tests for manifests, file names and compression. Data is synthetic, some deliberately corrupt."""

import bz2
import gzip
import io
import lzma
import random
import re
import tarfile
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from formlearn.plans.deliveries import check_files
from formlearn.session import temporary_settings
from formlearn.sources import manifest as manifests
from formlearn.sources import record_runs
from formlearn.sources.csv_files import read_csv
from formlearn.sources.manifest import list_files
from formlearn.sources.stores import FileSystemCache, qualify_paths
from tests.helpers import force_large_scale_strategies
from tests.test_csv_files import FIELD_FRAGMENTS, SCHEMA, to_csv, expected_rows


def zipped(*contents):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("folder")
        for index, content in enumerate(contents):
            archive.writestr(f"folder/{index}", content)
    return buffer.getvalue()


def tarred(*contents):
    with tarfile.open(fileobj=(buffer := io.BytesIO()), mode="w") as archive:
        for content in contents:
            member = tarfile.TarInfo("export")
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def make_edge_case_csv(n_records):
    rng = random.Random(1)
    fields = [
        "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(9))) for _ in range(99)
    ]
    records = [
        rng.sample(fields, rng.choice([0, 2, 3, 3, 4])) for _ in range(n_records)
    ]
    return "﻿" + to_csv("cab", records, "\r\n")


ENCODERS_BY_FILE_NAME = {
    "Y.CSV": bytes,
    "t.txt": bytes,
    "_draft [1]": bytes,
    ".{a,b}* 100%25?#.gz.old": bytes,
    "gz": bytes,
    "x.csv.gz": gzip.compress,
    "members.GZ": lambda content: gzip.compress(content[:2])
    + gzip.compress(content[2:]),
    "x.csv.bz2": bz2.compress,
    "x.CSV.XZ": lzma.compress,
    "x.zst": lambda content: pa.compress(content, "zstd", asbytes=True),
    "x.zip": zipped,
    "x.tar": tarred,
    "x.tar.gz": lambda content: gzip.compress(tarred(content)),
}
CORRUPT_FILES = {
    "plain.csv.gz": b"a\n1",
    "empty.csv.gz": b"",
    "cut.csv.gz": gzip.compress(make_edge_case_csv(9000).encode())[:-9],
    "plain.csv.bz2": b"a\n1",
    "cut.csv.xz": lzma.compress(b"a\n1")[:-9],
    "two.csv.zip": zipped(b"a", b"b"),
    "two.csv.tar": tarred(b"a", b"b"),
}


def test_reads_same_records_for_any_file_name_and_compression(
    spark, any_strategy, tmp_path
):
    content = make_edge_case_csv(2500)
    for name, encoder in ENCODERS_BY_FILE_NAME.items():
        (tmp_path / name).write_bytes(encoder(content.encode()))
    (tmp_path / "not named.csv").write_text("a\n1")
    paths = [str(tmp_path / name) for name in [*ENCODERS_BY_FILE_NAME, "t.txt"]]
    expected = [
        row
        for name in sorted(ENCODERS_BY_FILE_NAME)
        for row in expected_rows(name, content)
    ]
    assert sorted(read_csv(spark, paths, SCHEMA).collect()) == expected


def test_large_compressed_file_is_parsed_across_partitions(spark, tmp_path):
    (tmp_path / "big.gz").write_bytes(
        gzip.compress(to_csv("a", zip(range(9000)), "\n").encode())
    )
    with force_large_scale_strategies(spark):
        parsed_df = read_csv(spark, f"{tmp_path}/big.gz", "a int")
        rows = parsed_df.selectExpr("record_no - a", "spark_partition_id()").collect()
    assert [row[0] for row in rows] == [1] * 9000 and len({row[1] for row in rows}) > 2


def test_compressed_file_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "big.gz").write_bytes(gzip.compress((b"x" * 999 + b"\n") * 1000) * 60)
    part = {
        "file_name": "big.gz",
        "path": f"file:{tmp_path}/big.gz",
        "first_no": 0,
        "start": None,
    }
    tracemalloc.start()
    n_records = sum(
        len(batch["records"])
        for batch in record_runs._read_part(FileSystemCache(), part, False)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_records == 60_000 and peak_bytes < 8 * 2**20


def test_tiny_input_splits_do_not_drop_or_duplicate_records(spark, tmp_path):
    contents = {
        "a.csv": '﻿\r\n\na,b\n"1\n\n2",""""\r\n\r\n3',
        "b.csv": "\n\n\r\n",
        "c.csv": "a",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    split_conf = {"spark.sql.files.maxPartitionBytes": 2}
    with force_large_scale_strategies(spark), temporary_settings(spark, split_conf):
        rows = read_csv(spark, str(tmp_path), SCHEMA).collect()
    assert sorted(rows) == expected_rows("a.csv", contents["a.csv"])


def test_missing_or_corrupt_file_error_includes_path(spark, tmp_path):
    (tmp_path / "cut.gz").write_bytes(CORRUPT_FILES["cut.csv.gz"])
    with pytest.raises(FileNotFoundError, match=re.escape(f"{tmp_path}/c*.gz")):
        read_csv(spark, [f"{tmp_path}/cut.gz", f"{tmp_path}/c*.gz"], SCHEMA)
    with pytest.raises(Exception, match=f"Cannot read .*{tmp_path}/cut.gz"):
        read_csv(spark, f"{tmp_path}/cut.gz", SCHEMA).collect()


def test_check_files_reports_corrupt_files_without_raising(spark, tmp_path):
    for name, content in (CORRUPT_FILES | {"whole.csv.gz": gzip.compress(b"")}).items():
        (tmp_path / name).write_bytes(content)
    statuses = (
        check_files(spark, scoring=str(tmp_path))
        .select("file_name", "status")
        .collect()
    )
    expected = dict.fromkeys(CORRUPT_FILES, "unreadable") | {"whole.csv.gz": "empty"}
    assert sorted(statuses) == sorted(expected.items())


def test_manifest_lists_csv_files_recursively_with_sizes(spark, tmp_path):
    included = [
        "empty.csv",
        "A.CSV",
        "b.csv.gz",
        "1/b.csv.gz",
        "1/deep/c.csv",
        "2.csv/d.csv",
    ]
    excluded = ["notes.txt", "_hidden.csv", ".e.csv", "f.csv.tmp", "_temporary/g.csv"]
    for size, name in enumerate(included + excluded):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    manifest_df = list_files(spark, f"{tmp_path}/").select("size", "file_name")
    assert sorted(manifest_df.collect()) == list(enumerate(included))
    with pytest.raises(ValueError, match="b.csv.gz have the same name"):
        list_files(spark, [f"{tmp_path}/1", f"{tmp_path}/b.csv.gz"])


def test_directory_listing_uses_bounded_memory(spark, tmp_path, monkeypatch):
    paths_df = spark.sql("SELECT '' AS file_name, '' AS path")
    monkeypatch.setattr(
        type(paths_df), "mapInArrow", lambda df, function, schema: function
    )
    monkeypatch.setattr(manifests, "_BATCH_ROWS", 100)
    expand_batches = manifests._expand_paths(paths_df, is_top=True)
    directory_batch = pa.record_batch(
        {"file_name": [""], "path": [f"file://{tmp_path}"]}
    )

    def measure_peak_memory(n_files):
        for index in range(n_files):
            (tmp_path / f"{index}.csv").touch()
        tracemalloc.start()
        n_listed = sum(map(len, expand_batches(iter([directory_batch]))))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert n_listed == n_files
        return peak_bytes

    assert 2 * measure_peak_memory(300) > measure_peak_memory(6000)


def test_read_csv_returns_no_records_without_input_files(spark, tmp_path):
    assert (
        read_csv(spark, [], SCHEMA).count()
        == read_csv(spark, str(tmp_path)).count()
        == 0
    )


def test_qualify_paths_matches_spark_path_resolution(spark):
    relative, absolute, remote = qualify_paths(
        spark, ["a:b/c", "/d/e/", "hdfs://node:8020/f"]
    )
    assert re.fullmatch("file:///.+/a:b/c", relative)
    assert (absolute, remote) == ("file:///d/e", "hdfs://node:8020/f")
