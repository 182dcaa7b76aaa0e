"""Tests for WARC revisit resolution on a synthetic crawl against a brute-force search."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from branchbook.llm.revisits import RECORD_SCHEMA, resolve_revisits
from branchbook.llm.urls import canonical_url
from branchbook.session import override_settings
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import create_df, with_conflicting_columns

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def timestamp_at_hour(hour):
    return None if hour is None else datetime(2024, 3, 9) + timedelta(hours=hour)


def make_response(
    record_id,
    url,
    hour,
    headers="",
    status=200,
    truncated=None,
    digest=None,
    payload=None,
):
    body = str(record_id).encode() if payload is None else payload
    return (
        record_id,
        "response",
        url,
        timestamp_at_hour(hour),
        None,
        truncated,
        digest,
        status,
        headers,
        body,
    )


def make_revisit(record_id, url, hour, headers="", profile=NOT_MODIFIED, digest=None):
    return (
        record_id,
        "revisit",
        url,
        timestamp_at_hour(hour),
        profile,
        None,
        digest,
        304,
        headers,
        None,
    )


def resolve(spark, records):
    return resolve_revisits(
        with_conflicting_columns(create_df(spark, records, RECORD_SCHEMA)).withColumn(
            "url", F.lit("mine")
        )
    )


def test_canonical_urls(spark):
    cases = [
        ("<HTTP://User:x@Example.ORG.:80#top>", "http://example.org/"),
        (
            " https://example.org:443/A/./b/../%7e%2f%zz/. ",
            "https://example.org/A/~%2F%zz/",
        ),
        ("https://example.org:80/../..//a", "https://example.org:80//a"),
        (
            "http://example.org/?b=2&utm_source=x&a=9&&a=1&gclid",
            "http://example.org/?a=9&a=1&b=2",
        ),
        ("http://example.org/p?utm_medium=x", "http://example.org/p"),
        ("http://[::1]:8080", "http://[::1]:8080/"),
        ("/relative", None),
        ("", None),
        (None, None),
    ]
    assert_rows_equal(
        create_df(spark, cases, "url STRING, _ STRING").select(
            "url", canonical_url(F.col("url"))
        ),
        cases,
    )


def test_revisit_resolves_to_latest_prior_complete_response(spark, either_join):
    rng, records = random.Random(0), []
    for i in range(900):
        url, hour = (
            f"http://example.org/{0 if i % 3 == 0 else rng.randrange(60)}",
            rng.randrange(200),
        )
        status, truncated = rng.choice(
            [(200, None), (200, None), (200, "length"), (404, None)]
        )
        if rng.random() < (0.05 if i % 3 == 0 else 0.5):
            records.append(make_response(f"r{i}", url, hour, "", status, truncated))
        else:
            records.append(make_revisit(f"v{i}", url, hour))
    expected = []
    for record_id, _, url, timestamp, *_ in (
        record for record in records if record[1] == "revisit"
    ):
        candidates = [
            (r[3], r[0])
            for r in records
            if r[2] == url and r[3] < timestamp and r[7] == 200 and not r[5]
        ]
        expected.append(
            (record_id, max(candidates)[1], max(candidates)[1].encode())
            if candidates
            else (record_id, None, None)
        )
    with override_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        },
    ):
        assert_rows_equal(
            resolve(spark, records).select("record_id", "response_id", "payload"),
            expected,
        )


def test_etag_and_last_modified_validation(spark):
    cases = [
        ('ETag: "a"', 'etag:"a" ', "validated"),
        ('ETag: "a"', 'ETag: W/"a"', "validated"),
        ('ETag: W/"a"', 'ETag: "a"', "validator_mismatch"),
        (
            'ETag: "a"\r\nLast-Modified: x',
            'ETag: "b"\r\nLast-Modified: x',
            "validator_mismatch",
        ),
        ('ETag: "a"\r\nLast-Modified: x', "Last-Modified: x", "validated"),
        ("Last-Modified: x", "Last-Modified: y", "validator_mismatch"),
        ("Last-Modified: x", 'ETag: "a"', "validator_mismatch"),
        ('ETag: "a"', None, "unvalidated"),
    ]
    records = [make_response("r", "http://a/", 1, 'ETag: "a"', digest="sha1:A")]
    records.append(make_revisit("digest", "http://a", 2, 'ETag: "a"', digest="sha1:B"))
    for i, (response_headers, revisit_headers, _) in enumerate(cases):
        records += [
            make_response("r", f"http://a/{i}", 1, response_headers),
            make_revisit(str(i), f"HTTP://A:80/{i}", 2, revisit_headers),
        ]
    expected = [
        (str(i), outcome, outcome != "validator_mismatch")
        for i, (*_, outcome) in enumerate(cases)
    ]
    actual_df = resolve(spark, records).selectExpr(
        "record_id", "outcome", "payload IS NOT NULL"
    )
    assert_rows_equal(actual_df, [*expected, ("digest", "validator_mismatch", False)])


def test_validation_falls_back_to_etags_when_digests_are_not_comparable(spark):
    empty_payload_digest = base64.b32encode(hashlib.sha1().digest()).decode()
    cases = [
        (f"sha1:{empty_payload_digest}", "a", "validated"),
        (f"sha1:{empty_payload_digest}", "b", "validator_mismatch"),
        (f"md5:{'B' * 32}", "a", "validated"),
        (f"sha1:{'0' * 40}", "a", "validated"),
        (f"SHA-1:{'a' * 32}", "b", "validated"),
        (f"SHA-1:{'b' * 32}", "a", "validator_mismatch"),
    ]
    records = [
        make_response("r", "http://a", 1, 'ETag: "a"', digest=f"sha1:{'A' * 32}")
    ]
    for i, (digest, etag, _) in enumerate(cases):
        records.append(
            make_revisit(str(i), "http://a", 2, f'ETag: "{etag}"', digest=digest)
        )
    expected = [(str(i), outcome) for i, (*_, outcome) in enumerate(cases)]
    assert_rows_equal(resolve(spark, records).select("record_id", "outcome"), expected)


def test_only_permitted_headers_are_merged(spark):
    response_headers = "HTTP/1.1 200 OK\r\nContent-Length: 5\r\nLink: <a>\r\nLink: <b>\r\nServer: x\r\nDate: then"
    revisit_headers = "Content-Length: 0\nConnection: close, X-Hop\nx-hop: 1\nLINK: <c>,\n\t<d>\nDate: now\nAge: 1\nAge: 2"
    merged_headers = (
        resolve(
            spark,
            [
                make_response("r", "http://a", 1, response_headers),
                make_revisit("v", "http://a", 2, revisit_headers),
            ],
        )
        .first()
        .http_headers
    )
    assert merged_headers.split("\r\n") == [
        "Content-Length: 5",
        "Server: x",
        "LINK: <c>, <d>",
        "Date: now",
        "Age: 1",
        "Age: 2",
    ]


def test_edge_case_records(spark):
    large_payload = b"x" * 3_000_000
    records = [
        *[make_response("r", "http://a", 1, payload=large_payload)] * 2,
        *[make_revisit("twice", "http://a", 2)] * 2,
        make_revisit("same moment", "http://a", 1),
        make_revisit("no date", "http://a", None),
        make_revisit(
            "other profile", "http://a", 2, profile="identical-payload-digest"
        ),
        *[make_response("r", None, 1), make_revisit("no url", None, 2)],
        *[
            make_response(None, "http://b", 1, None, payload=b""),
            make_response("r", "http://b", None),
        ],
        make_revisit(None, "http://b", 2, None, None),
        (None,) * 10,
    ]
    unresolved = [
        (record_id, "no_earlier_response", None)
        for record_id in ("same moment", "no date", "no url")
    ]
    expected = [
        *[("twice", "unvalidated", large_payload)] * 2,
        (None, "unvalidated", b""),
        *unresolved,
    ]
    assert_rows_equal(
        resolve(spark, records).select("record_id", "outcome", "payload"), expected
    )


def test_skewed_response_is_spread_across_partitions(spark, no_broadcast):
    records = [
        make_response("r", "http://a", 0),
        *(make_revisit(f"v{hour}", "http://a", hour) for hour in range(1, 2001)),
    ]
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        resolved_df = resolve(spark, records)
        # One shuffle for the revisits and one for the payloads.
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning.*copy#",
                    get_physical_plan(resolved_df, "simple"),
                )
            )
            == 2
        )
        rows = resolved_df.select(
            "payload", F.spark_partition_id().alias("task")
        ).collect()
    assert [row.payload for row in rows] == [b"r"] * 2000
    assert len({row.task for row in rows}) > 1


def test_empty_input(spark):
    assert resolve(spark, []).collect() == []
