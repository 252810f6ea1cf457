"""Test the CSV reader against Python's csv module on synthetic and deliberately corrupted files."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlearn.session import temporary_settings
from formlearn.sources.csv_files import open_files, read_csv, read_records
from formlearn.sources.storage import create_small_table
from tests import brute_force as plain
from tests.helpers import force_large_scale_strategies

SCHEMA = "a string, b string, c string"
FIELD_FRAGMENTS = ["x", "é", "🙂", " ", ",", '"', "\\", "\n", "\r\n", "\r", "NA", "\t"]
FIELDS = st.lists(st.sampled_from(FIELD_FRAGMENTS), max_size=5).map("".join)
FILES = st.tuples(
    st.permutations("abcd").map(lambda names: names[:3]),
    st.lists(st.lists(FIELDS, max_size=4), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
)


def to_csv(header, records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *records])
    return buffer.getvalue()


def expected_rows(file_name, content):
    header, records = plain.split_csv(content)
    return [
        (
            file_name,
            record_no,
            *(
                plain.value_of(dict(zip(header, fields)).get(column))
                for column in "abc"
            ),
        )
        for record_no, fields in enumerate(records, start=1)
        if len(fields) <= len(header)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(files=st.lists(FILES, min_size=8, max_size=9))
def test_packed_file_parsing_matches_csv_module(spark, files):
    contents = {f"f{number}.csv": to_csv(*file) for number, file in enumerate(files)}
    columns = {"file_name": list(contents), "content": list(contents.values())}
    parsed_df = read_csv(
        spark,
        create_small_table(spark, columns, "file_name string, content string"),
        SCHEMA,
    )
    assert sorted(parsed_df.collect()) == [
        row for file in contents.items() for row in expected_rows(*file)
    ]


def test_reads_large_file_across_arbitrary_split_boundaries(spark, tmp_path):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(rng.choice([0, 2, 3, 3, 3, 4]))
        ]
        for _ in range(300)
    ]
    records[150] = ["a field that spans\n\nwhole splits\n" * 50, "y", "z"]
    content = "\ufeff" + to_csv(["c", "a", "b"], records, "\r\n")
    (tmp_path / "wave 2+ [draft].csv").write_bytes(content.encode())
    small_split_conf = {"spark.sql.files.maxPartitionBytes": 331}
    with force_large_scale_strategies(spark), temporary_settings(
        spark, small_split_conf
    ):
        rows = read_csv(spark, str(tmp_path), SCHEMA).collect()
    assert sorted(rows) == expected_rows("wave 2+ [draft].csv", content)


def test_oversized_packed_file_is_parsed_in_multiple_partitions(spark):
    content = to_csv("ab", [[number, "x" * 200] for number in range(1, 20_000)], "\n")
    packed_df = spark.createDataFrame([("big.csv", content)], ["file_name", "content"])
    rows = (
        read_csv(spark, packed_df, "a bigint")
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[1:3] for row in rows) == [
        (number, number) for number in range(1, 20_000)
    ]
    assert len({row[3] for row in rows}) > 2


def test_long_field_is_not_truncated(spark, tmp_path):
    field = 'say "hi",\n' * 200_000
    (tmp_path / "long.csv").write_text(to_csv("a", [[field]], "\n"))
    assert read_csv(spark, str(tmp_path / "long.csv"), "a string").first().a == field


def test_reports_malformed_files_without_failing(spark, tmp_path, any_strategy):
    files = {
        "empty.csv": b"",
        "blank.csv": b"\r\n\n",
        "stray.csv": b'a,b\n1,2\n3,the 5" by 7" card\n4\n5,6,7\n"never closed,8\n9,10\n',
        "binary.csv": b"b\n\xff\xfe\x00\n",
        "notes.txt": b"a\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_records(open_files(spark, str(tmp_path)), "a int")
    diagnostics_df = records_df.select(
        "file_name", "record_no", "absent_columns", "shape"
    )
    assert sorted(diagnostics_df.collect()) == [
        ("binary.csv", 0, ["a"], "header"),
        ("binary.csv", 1, ["a"], "regular"),
        ("blank.csv", 0, ["a"], "header"),
        ("empty.csv", 0, ["a"], "header"),
        ("stray.csv", 0, [], "header"),
        ("stray.csv", 1, [], "regular"),
        ("stray.csv", 2, [], "malformed"),
        ("stray.csv", 3, [], "short"),
        ("stray.csv", 4, [], "overlong"),
        ("stray.csv", 5, [], "malformed"),
    ]


@pytest.mark.parametrize(
    ("cell", "value"), [("2.5", 2.5), ("NaN", None), ("many", None)]
)
def test_maps_headers_and_casts_to_schema_types(spark, tmp_path, cell, value):
    (tmp_path / "one.csv").write_text(f'"How much, e.g. in kg?"\n{cell}')
    parsed_df = read_csv(
        spark, str(tmp_path), "amount double", {"amount": "How much, e.g. in kg?"}
    )
    assert parsed_df.collect() == [("one.csv", 1, value)]


def test_infers_columns_when_no_schema_is_given(spark, tmp_path):
    (tmp_path / "1.csv").write_text("Why? (e.g. cost),long name\nx,NA\n")
    (tmp_path / "2.csv").write_text("z,long name,extra\n1,2,3\n")
    parsed_df = read_csv(spark, str(tmp_path), headers={"short": "long name"})
    assert parsed_df.columns[2:] == ["Why? (e.g. cost)", "z", "short", "extra"]
    assert sorted(parsed_df.collect()) == [
        ("1.csv", 1, "x", None, None, None),
        ("2.csv", 1, None, "1", "2", "3"),
    ]


def test_skipped_files_are_not_opened(spark, tmp_path):
    # This file is not valid gzip despite its extension, so opening it would fail.
    (tmp_path / "old.csv.gz").write_text("a\n1")
    (tmp_path / "new.csv").write_text("a\n2")
    skip_df = create_small_table(
        spark, {"file_name": ["old.csv.gz"]}, "file_name string"
    )
    files = open_files(spark, str(tmp_path), skip_df)
    assert read_csv(spark, files, "a int").collect() == [("new.csv", 1, 2)]
