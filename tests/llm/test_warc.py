"""Test WARC derivatives of synthetic response records and their round trip through files."""

import base64
import gzip
import hashlib
import html
import json
import re

from formlearn.llm import jobs
from formlearn.llm.warc_derivatives import derive_records
from formlearn.llm.warc_records import read_warc, write_warc
from tests.helpers import collect_rows
from tests.llm.corpora import make_df

PAGE = "<title>Café</title><meta name=a content=b><p>Crème <a href='/x?a&amp;b'>brûlée</a><p>two"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(name, payload, *http_headers, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.org/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def parse_and_validate_record(record):
    """Validate a record's content length and digest, then return its headers and block."""
    warc_header, _, block = record.partition("\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in warc_header.split("\r\n")[1:])
    assert headers["Content-Length"] == str(len(block.encode()))
    assert headers["WARC-Block-Digest"] == sha1(block.encode())
    return headers, block


def derive(spark, records, **settings):
    df = make_df(spark, records.items(), "source string, record binary")
    rows = collect_rows(derive_records(df, **settings))
    return {(row["source"], row["warc_type"]): row for row in rows}


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    gzipped = gzip.compress(PAGE.encode("latin-1"))
    payload = b"a\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    http_headers = [
        "Content-Type: text/html; charset=ISO-8859-1",
        "Set-Cookie: a",
        "Set-Cookie: b",
    ]
    http_headers += ["Content-Encoding: gzip", "Transfer-Encoding: chunked"]
    record = make_response_record("p", payload, *http_headers)
    rows = derive(spark, {"p": record})

    metadata, metadata_json = parse_and_validate_record(rows["p", "metadata"]["record"])
    conversion, text = parse_and_validate_record(rows["p", "conversion"]["record"])
    assert text == "Crème brûlée\ntwo"
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert conversion["WARC-Record-ID"] != metadata["WARC-Record-ID"]
    for headers in (metadata, conversion):
        assert headers["WARC-Refers-To"] == "<urn:x:p>"
        assert headers["WARC-Target-URI"] == "http://example.org/p"
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"

    def format_headers(fields):
        return [f"{field['name']}: {field['value']}" for field in fields]

    warc_header, _, block = record.partition(b"\r\n\r\n")
    envelope = json.loads(metadata_json)["Envelope"]
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        format_headers(envelope["WARC-Header-Metadata"])
        == warc_header.decode().split("\r\n")[1:]
    )
    assert envelope["Payload-Metadata"]["Block-Digest"] == sha1(block)
    assert (format_headers(response["Headers"]), response["Entity-Digest"]) == (
        http_headers,
        sha1(payload),
    )
    assert response["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "value": "b"}]},
        "Links": [{"path": "A@/href", "url": "/x?a&b"}],
    }


def test_handles_malformed_and_edge_case_records(spark):
    text_header = "Content-Type: text/plain"
    gzip_header = "Content-Encoding: gzip"
    # The invalid records are corrupted on purpose.
    records = {
        "null": None,
        "junk": b"\xff\x00",
        "request": make_response_record("r", b"", kind="request"),
        "image": make_response_record("i", b"\x89PNG", "Content-Type: image/png"),
        "empty": make_response_record("e", b"", f"{text_header}; charset=nonsense"),
        "cut": make_response_record("c", b"hello", text_header)[:-1],
        "altered": make_response_record("a", b"hello", text_header).replace(
            b"hello", b"jello"
        ),
        "bomb": make_response_record(
            "b", gzip.compress(bytes(9999)), text_header, gzip_header
        ),
    }
    rows = derive(spark, records, max_inflated_bytes=1000)
    assert {key: row["problem"] for key, row in rows.items()} == {
        ("null", None): "malformed_record",
        ("junk", None): "malformed_record",
        ("image", "metadata"): None,
        ("bomb", "metadata"): "inflates_too_far",
        **{("empty", kind): None for kind in ("metadata", "conversion")},
        **{("cut", kind): "truncated_block" for kind in ("metadata", "conversion")},
        **{("altered", kind): "digest_mismatch" for kind in ("metadata", "conversion")},
    }
    assert parse_and_validate_record(rows["empty", "conversion"]["record"])[1] == ""
    assert derive(spark, {}) == {}


def test_warc_files_round_trip(spark, tmp_path):
    nested = b"x\r\n\r\n" + make_response_record("inner", b"y") + b"\r\n\r\n"
    payloads = [PAGE.encode(), b"\xff\xfe\x00", nested, b"", b"long\r\n" * 200_000]
    records = [
        make_response_record(n, data, "Content-Type: text/plain")
        for n, data in enumerate(payloads)
    ]
    (tmp_path / "in").mkdir()
    gzip_members = b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    (tmp_path / "in" / "crawl.warc.gz").write_bytes(gzip_members)
    source_df = read_warc(spark, str(tmp_path / "in"))
    assert [row["record"] for row in collect_rows(source_df)] == records

    derived_df = derive_records(source_df)
    write_warc(derived_df, str(tmp_path / "out"))
    reloaded = collect_rows(read_warc(spark, str(tmp_path / "out")))
    assert [row["record"].decode() for row in reloaded] == [
        row["record"] for row in collect_rows(derived_df)
    ]


def test_handles_duplicate_responses_and_column_name_collisions(spark):
    row = (
        make_response_record("p", b"text", "Content-Type: text/plain"),
        *["mine"] * 4,
    )
    schema = "record binary, source string, row string, block string, Problem string"
    rows = collect_rows(derive_records(make_df(spark, [row] * 2, schema)))
    assert len(rows) == 4 and len({row["record"] for row in rows}) == 2
    values = {(row["source"], row["row"], row["block"], row["problem"]) for row in rows}
    assert values == {("mine", "mine", "mine", None)} and "Problem" not in rows[0]


def test_archive_derivatives_match_regex_reference(spark, learning_dir, tmp_path):
    pages = {
        row["page_id"]: row["html"]
        for row in collect_rows(f"{learning_dir}/pages.parquet")
    }
    records = {
        n: make_response_record(n, pages[n].encode(), "Content-Type: text/html")
        for n in pages
    }
    (tmp_path / "crawl.warc").write_bytes(b"\r\n\r\n".join([*records.values(), b""]))
    rows = collect_rows(jobs.archive_derivatives(spark, str(tmp_path)))
    rows_by_key = {(row["refers_to"], row["warc_type"]): row for row in rows}
    assert len(rows) == len(rows_by_key) == 2 * len(pages)
    for n, page in pages.items():
        conversion, metadata = (
            rows_by_key[f"<urn:x:{n}>", kind] for kind in ("conversion", "metadata")
        )
        fragments = re.split("<[^>]*>", page.partition("<body>")[2])
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert parse_and_validate_record(conversion["record"])[1] == "\n".join(
            filter(None, blocks)
        )
        payload = json.loads(parse_and_validate_record(metadata["record"])[1])[
            "Envelope"
        ]["Payload-Metadata"]
        links = payload["HTTP-Response-Metadata"]["HTML-Metadata"]["Links"]
        expected_urls = map(html.unescape, re.findall('href="([^"]*)"', page))
        assert [link["url"] for link in links] == list(expected_urls)
        for row in (conversion, metadata):
            assert row["source_block_digest"] == sha1(
                records[n].partition(b"\r\n\r\n")[2]
            )
            assert (row["source_payload_digest"], row["problem"]) == (
                sha1(page.encode()),
                None,
            )
