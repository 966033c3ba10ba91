"""Tests for WARC parsing and revisit resolution. All archive records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from ringdesk.llm.revisits import canonical_url, resolve_revisits
from ringdesk.llm.warc import parse_records, read_warc
from tests.support import frame

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 06 Jan 2025 00:00:00 GMT"


def make_warc_record(
    record_id, url, minute, status=200, headers=(), body=b"", fields=()
) -> bytes:
    timestamp = datetime(2025, 3, 9, tzinfo=UTC) + timedelta(minutes=minute or 0)
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    lines = [
        "WARC/1.1",
        *fields,
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        record_id and f"WARC-Record-ID: {record_id}",
        url and f"warc-target-uri: <{url}>",
        f"WARC-Date: {'soon' if minute is None else timestamp.strftime('%Y-%m-%dT%H:%M:%SZ')}",
        status == 304 and f"WARC-Profile: {REVISIT_PROFILE_PREFIX}server-not-modified",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*filter(None, lines), "", ""]).encode() + block + b"\r\n\r\n"


def parse_raw_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


@pytest.mark.parametrize(
    "filesystem", [None, LocalFileSystem(), SubTreeFileSystem("/", LocalFileSystem())]
)
def test_read_warc_handles_plain_gzipped_and_truncated_files(
    spark, tmp_path, filesystem
):
    bodies = [bytes(range(256)), b"", b"a\r\n\r\nWARC/1.1\r\n\r\n", b"x" * 3_000_000]
    records = [
        make_warc_record(f"r{i}", "http://a.test/", i, body=body)
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "plain #1 100%.warc").write_bytes(b"stray\r\n" + b"".join(records[:2]))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    (tmp_path / "short.warc").write_bytes(
        make_warc_record("short", "http://a.test/", 0, body=b"abcdef")[:-7]
    )
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(records[0])[:40])
    rows_by_id = {
        row.record_id: row
        for row in read_warc(spark, str(tmp_path), filesystem).collect()
    }
    assert [rows_by_id[f"r{i}"].payload for i in range(4)] == bodies
    assert {record_id for record_id, row in rows_by_id.items() if row.truncated} == {
        "short",
        None,
    }
    assert (
        rows_by_id[None].warc_type is None
        and rows_by_id["r0"].target_uri == "http://a.test/"
    )


def test_canonical_url_normalizes_variants(spark):
    cases = {
        "HTTP://me@WWW.A.test:80?b=2&utm_source=x&a=1#top": "a.test/?a=1&b=2",
        "https://a.test:443/Two words/": "a.test/Two%20words/",
        "http://a.test:443/?gclid=1": "a.test:443/",
        "ftp://a.test/x": "ftp://a.test/x",
        "dns:a.test": None,
        None: None,
    }
    urls_df = frame(spark, [(url,) for url in cases], {"url": "string"})
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == cases


def test_resolve_revisits_checks_cache_validators_and_merges_allowed_headers(spark):
    validator_cases = {
        "strong": (['ETag: "1"'], ['ETag: "1"'], "resolved"),
        "weak": (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        "upgraded": (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        "changed": (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            ['ETag: "2"', LAST_MODIFIED_HEADER],
            "validator_mismatch",
        ),
        "dated": (
            ['ETag: "1"', LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER],
            "resolved",
        ),
        "bare": ([], [], "resolved"),
        "apart": ([LAST_MODIFIED_HEADER], ['ETag: "1"'], "unverified"),
    }
    records = [None, b"", b"\xff junk"]
    for name, (original_headers, revisit_headers, _) in validator_cases.items():
        url = f"http://{name}.test/"
        records += [
            make_warc_record("first", url, 0, 200, original_headers, b"page"),
            make_warc_record(name, url, 1, 304, revisit_headers),
        ]
    original_headers = [
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "X-Kept: one,\r\n two",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "X-New: 1",
        "X-Hop: 1",
        "Connection: close, X-Hop",
    ]
    url = "http://merged.test/"
    long_body = bytes(range(256)) * 8000
    records += [
        *[make_warc_record(None, url, 0, 200, original_headers, long_body)] * 2,
        make_warc_record("error", url, 1, 500),
        make_warc_record("cut", url, 2, fields=["WARC-Truncated: length"]),
        make_warc_record("same instant", url, 300),
        *[
            make_warc_record(
                "merged", "https://www.merged.test#x", 300, 304, revisit_headers
            )
        ]
        * 2,
        make_warc_record("early", url, 0, 304),
        make_warc_record("no url", None, 5, 304),
        make_warc_record("no date", url, None, 304),
        make_warc_record(
            "other",
            url,
            9,
            304,
            fields=[f"WARC-Profile: {REVISIT_PROFILE_PREFIX}identical-payload-digest"],
        ),
    ]
    archive_df = parse_raw_records(spark, records).withColumns(
        {"content": F.lit(1), "outcome": F.lit(2)}
    )
    rows = resolve_revisits(archive_df).collect()

    expected = {name: outcome for name, (_, _, outcome) in validator_cases.items()}
    expected |= {"merged": "resolved", "early": "no_earlier_response"}
    expected |= {"no url": "malformed", "no date": "malformed"}
    assert {row.record_id: row.outcome for row in rows} == expected
    assert all((row.payload is None) == (row.headers is None) for row in rows)
    assert all((row.payload is None) == (row.outcome != "resolved") for row in rows)
    merged, duplicate = (row for row in rows if row.record_id == "merged")
    assert (
        merged == duplicate
        and merged.payload == long_body
        and merged.original_id is None
    )
    expected_headers = [
        ("content-length", "4"),
        ("x-kept", "one, two"),
        ("vary", "c"),
        ("x-new", "1"),
    ]
    assert list(map(tuple, merged.headers)) == expected_headers
    assert resolve_revisits(archive_df.limit(0)).collect() == []


def test_resolve_revisits_matches_brute_force_with_skewed_urls(spark, salted):
    rng = random.Random(0)
    captures = [
        (rng.choice("aaaabcdefg"), rng.randrange(400), f"{i:03}", rng.random() < 0.1)
        for i in range(600)
    ]
    records = [
        make_warc_record(
            record_id,
            f"http://{host}.test",
            minute,
            200 if is_response else 304,
            body=record_id.encode(),
        )
        for host, minute, record_id, is_response in captures
    ]

    def find_original_payload(host, minute):
        earlier_responses = [
            c for c in captures if c[0] == host and c[1] < minute and c[3]
        ]
        return max(earlier_responses)[2].encode() if earlier_responses else None

    resolved = (
        resolve_revisits(parse_raw_records(spark, records))
        .select("record_id", "payload")
        .collect()
    )
    expected = [
        (record_id, find_original_payload(host, minute))
        for host, minute, record_id, is_response in captures
        if not is_response
    ]
    assert sorted(map(tuple, resolved)) == expected
