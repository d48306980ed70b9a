"""Tests for WARC I/O and revisit resolution. All records, URLs and headers are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lendlens.llm.revisits import resolve_revisits
from lendlens.llm.warc import canonical_url, parse_records, read_warc, write_warc
from lendlens.runtime import create_small_df
from tests.llm.corpus import records

REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit"
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def record(warc_type, record_id, url, minute, http_lines, body=b"", warc=()):
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    date = (
        "soon"
        if minute is None
        else f"{START_TIME + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *warc,
    ]
    header_lines += [f"WARC-Date: {date}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def response(record_id, url, minute, *headers, body=b"page", status=200, warc=()):
    return record(
        "response",
        record_id,
        url,
        minute,
        [f"HTTP/1.1 {status} Status", *headers],
        body,
        warc,
    )


def revisit(record_id, url, minute, *headers, profile="server-not-modified", warc=()):
    http_lines = ["HTTP/1.1 304 Not Modified", *headers]
    return record(
        "revisit",
        record_id,
        url,
        minute,
        http_lines,
        warc=[f"{REVISIT_PROFILE_PREFIX}/{profile}", *warc],
    )


def resolved(spark, raw_records):
    df = create_small_df(
        spark, [(raw_record,) for raw_record in raw_records], "record binary"
    ).repartition(3)
    extra_columns = dict.fromkeys(
        ["url", "record", "content", "outcome", "original"], F.lit(1)
    )
    return records(resolve_revisits(parse_records(df).withColumns(extra_columns)))


def test_canonical_urls(spark):
    expected = {
        "HTTP://User:pw@Example.COM.:80": "http://example.com/",
        "<https://example.com:443/a/./b/../C?z=1&utm_source=x&a=2#top>": "https://example.com/a/C?a=2&z=1",
        "https://example.com:80/%7euser/%2f%zz%?gclid=1": "https://example.com:80/~user/%2F%zz%",
        "http://www.example.com/a/b/..": "http://www.example.com/a/",
        "http://[::1]:8080/../x//y/": "http://[::1]:8080/x//y/",
        "example.com/relative": None,
        "": None,
        None: None,
    }
    urls = create_small_df(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


@pytest.fixture(scope="module")
def outcomes(spark):
    etag = 'ETag: "v1"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    stored_headers = [
        etag,
        "Content-Type: text/html",
        "Content-Length: 9",
        "Cache-Control: a",
        "Vary: x",
        "Expires: never",
    ]
    revisit_headers = [
        etag,
        "content-length: 0",
        "CACHE-CONTROL: b",
        "Cache-Control: c,\r\n d",
        "Set-Cookie: s",
        "Expires: now",
    ]
    raw_records = [
        response("old", "http://a.test/", 0, 'ETag: "v0"'),
        *[
            response(
                "new",
                "http://a.test/",
                1,
                *stored_headers,
                body=b"\xff\x00\r\n\r\n\xc3",
            )
        ]
        * 2,
        response("error", "http://a.test/", 2, etag, status=500),
        response("cut", "http://a.test/", 3, etag, warc=["WARC-Truncated: length"]),
        response("torn", "http://a.test/", 4, etag, body=b"long page")[:-8],
        response("same instant", "http://a.test/", 5, 'ETag: "v2"'),
        revisit(
            "merged",
            "HTTP://A.test:80#x",
            5,
            *revisit_headers,
            "Connection: close, Expires",
        ),
        revisit("stale", "http://a.test/", 6, etag),
        *[revisit("early", "http://a.test/", 0, etag)] * 2,
        revisit("undated", "http://a.test/", None, etag),
        revisit(
            "other profile",
            "http://a.test/",
            5,
            etag,
            profile="identical-payload-digest",
        ),
        response("tie 1", "http://b.test/", 0, etag, last_modified),
        response(
            "tie 2",
            "http://b.test/",
            0,
            etag,
            last_modified,
            warc=["WARC-Payload-Digest: sha1:AAAA"],
            body=b"",
        ),
        revisit("weak", "http://b.test/", 1, 'ETag: W/"v1"'),
        revisit("by date", "http://b.test/", 1, last_modified),
        revisit("tag over date", "http://b.test/", 1, 'ETag: "v9"', last_modified),
        revisit(
            "digest over tag",
            "http://b.test/",
            1,
            etag,
            warc=["WARC-Payload-Digest: sha1:BBBB"],
        ),
        revisit("bare", "http://b.test/", 1),
        response(
            "weakly tagged", "http://c.test/", 0, 'ETag: W/"v1"', body=b"x" * 3_000_000
        ),
        revisit("strong", "http://c.test/", 1, etag),
        revisit("large", "http://c.test/", 1, 'ETag: W/"v1"'),
        response("nowhere", "not a url", 0, etag),
        revisit("lost", "not a url", 1, etag),
        None,
        b"",
        b"\xff junk",
    ]
    rows = resolved(spark, raw_records)
    assert len(rows) == 13
    return {row["record_id"]: row for row in rows}


def test_revisits_are_validated_against_latest_prior_full_response(outcomes):
    assert {
        record_id: (row["original_record_id"], row["outcome"])
        for record_id, row in outcomes.items()
    } == {
        "merged": ("new", "resolved"),
        "stale": ("same instant", "validator_mismatch"),
        "early": (None, "no_original"),
        "undated": (None, "no_original"),
        "weak": ("tie 2", "resolved"),
        "by date": ("tie 2", "resolved"),
        "tag over date": ("tie 2", "validator_mismatch"),
        "digest over tag": ("tie 2", "validator_mismatch"),
        "bare": ("tie 2", "no_validator"),
        "strong": ("weakly tagged", "validator_mismatch"),
        "large": ("weakly tagged", "resolved"),
        "lost": (None, "no_original"),
    }


def test_only_permitted_headers_are_merged(outcomes):
    assert [
        (field["name"], field["value"]) for field in outcomes["merged"]["headers"]
    ] == [
        ("content-type", "text/html"),
        ("content-length", "9"),
        ("vary", "x"),
        ("expires", "never"),
        ("etag", '"v1"'),
        ("cache-control", "b"),
        ("cache-control", "c, d"),
    ]


def test_only_resolved_revisits_get_the_payload(outcomes):
    payloads = {
        record_id: row["payload"]
        for record_id, row in outcomes.items()
        if row["payload"] is not None
    }
    assert payloads == {
        "merged": b"\xff\x00\r\n\r\n\xc3",
        "weak": b"",
        "by date": b"",
        "large": b"x" * 3_000_000,
    }


def test_skewed_urls_match_brute_force_reference(spark):
    rng = random.Random(2)
    urls = ["http://hot.test/"] * 20 + [f"http://cold.test/{i}" for i in range(10)]
    responses = [(rng.choice(urls), rng.randrange(100), f"f{i}") for i in range(40)]
    revisits = [(rng.choice(urls), rng.randrange(300), f"v{i}") for i in range(600)]
    raw_records = [
        response(record_id, url, minute, "ETag: t", body=record_id.encode())
        for url, minute, record_id in responses
    ]
    raw_records += [
        revisit(record_id, url, minute, "ETag: t")
        for url, minute, record_id in revisits
    ]
    expected = {}
    for url, minute, record_id in revisits:
        prior_responses = [
            candidate
            for candidate in responses
            if candidate[0] == url and candidate[1] < minute
        ]
        expected[record_id] = (
            max(prior_responses)[2].encode() if prior_responses else None
        )
    assert {
        row["record_id"]: row["payload"] for row in resolved(spark, raw_records)
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []) == []


def test_plain_and_gzipped_files_are_read_record_by_record(spark, tmp_path):
    nested = response("inner", "http://a.test/", 0)
    (tmp_path / "one.warc").write_bytes(
        response("outer", "http://a.test/", 0, "ETag: t", body=nested)
    )
    members = (
        gzip.compress(revisit(record_id, "http://a.test/", 1, "ETag: t"))
        for record_id in ("first", "second")
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(members))
    rows = records(resolve_revisits(read_warc(spark, str(tmp_path))))
    assert {row["record_id"]: row["payload"] for row in rows} == {
        "first": nested,
        "second": nested,
    }
    assert rows[0]["original_date"] == START_TIME


def test_truncated_file_keeps_complete_records_and_reports_its_path(spark, tmp_path):
    body = random.Random(3).randbytes(20_000)
    complete_record, last_record = (
        response(record_id, "http://a.test/", 0, body=body)
        for record_id in ("whole", "last")
    )
    compressed = gzip.compress(complete_record) + gzip.compress(last_record)
    # Deliberately corrupted files.
    corrupt_files = {
        "in_block.gz": compressed[:-5_000],
        "in_member_header.gz": compressed[: len(gzip.compress(complete_record)) + 4],
        "junk_after.gz": gzip.compress(complete_record) + b"junk",
        "in_head": complete_record + last_record[:30],
    }
    for filename, content in (corrupt_files | {"empty": b""}).items():
        (tmp_path / filename).write_bytes(content)
    rows = records(read_warc(spark, str(tmp_path)))
    assert [
        (row["payload"], row["torn_file"]) for row in rows if not row["truncated"]
    ] == [(body, None)] * 4
    truncated_by_file = {
        row["torn_file"].rpartition("/")[2]: row for row in rows if row["truncated"]
    }
    assert set(truncated_by_file) == set(corrupt_files) and len(rows) == 8
    assert (
        truncated_by_file["in_block.gz"]["record_id"] == "last"
        and body[:9_000] in truncated_by_file["in_block.gz"]["payload"]
    )


def test_write_read_round_trip_preserves_payloads(spark, tmp_path):
    bodies = {"binary": bytes(range(256)) + b"\r\n\r\n", "empty": b""}
    raw_records = [
        (response(record_id, "http://a.test/", 0, body=body),)
        for record_id, body in bodies.items()
    ]
    write_warc(
        spark.createDataFrame([*raw_records, (None,)], "record binary"),
        str(tmp_path / "crawl"),
    )
    assert {
        row["record_id"]: row["payload"]
        for row in records(read_warc(spark, str(tmp_path / "crawl")))
    } == bodies
