"""Resolve "not modified" revisit records in a web archive to their original responses.

When a server answers a conditional request with 304, a WARC file stores a ``revisit`` record without a body. Its
payload comes from the latest earlier full response for the same URL, provided that their validators match. Its
headers are that response's headers, updated from the 304 per the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

import hashlib
from base64 import b16encode, b32encode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.llm.frames import evaluate_once
from branchbook.llm.urls import canonical_url
from branchbook.operators.lookup import join_lookup
from branchbook.operators.running import with_running_max
from branchbook.sources.checkpoints import checkpoint_as_table

RECORD_SCHEMA = (
    "record_id STRING, warc_type STRING, target_uri STRING, warc_date TIMESTAMP_NTZ, profile STRING, "
    "truncated STRING, payload_digest STRING, http_status INT, http_headers STRING, payload BINARY"
)

# A 304 must not update these headers: they describe its own connection, or the stored body, which it does not include.
_HOP_BY_HOP_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection te "
    "trailer transfer-encoding upgrade"
).split()
_BODY_HEADERS = "content-digest content-encoding content-length content-md5 content-range content-type".split()

# Some crawlers record the digest of the 304's own empty body, which cannot be used to validate the page.
_EMPTY_PAYLOAD_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm).digest()).decode().rstrip('=').lower()}"
    for algorithm in ("md5", "sha1", "sha256", "sha512")
    for encode in (b16encode, b32encode)
]

_REVISITS_PER_COPY = 200

_IS_FULL_RESPONSE = "lower(warc_type) = 'response' AND http_status = 200 AND truncated IS NULL AND payload IS NOT NULL"
_IS_NOT_MODIFIED = "lower(warc_type) = 'revisit' AND coalesce(contains(profile, 'server-not-modified'), http_status = 304)"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``. Columns outside ``RECORD_SCHEMA`` are ignored.

    Each row has the revisit's ``record_id``, ``canonical_url`` and ``warc_date``, the ``response_id`` and
    ``response_date`` of the latest complete 200 response that is strictly earlier, and an ``outcome``:

    - ``validated``: the first comparable validator matches, checking payload digest, ETag, then Last-Modified.
      Digests are not comparable if their algorithms or encodings differ, or if the revisit's is of an empty body.
    - ``unvalidated``: the 304 has no validator, so the response is accepted unchecked.
    - ``validator_mismatch``: the 304 has a validator that differs from the response's or is missing from it.
    - ``no_earlier_response``: also used when the date is null, or the URL is null or not absolute.

    The first two get the merged ``http_headers`` and the full ``payload``, which may be empty; the others get nulls.
    Timestamp ties between responses are broken by the greatest ``record_id``. Duplicate responses are deduplicated,
    while duplicate revisits are preserved. No task holds all the records of a URL, however often it was fetched.
    """
    record_hash = F.xxhash64(
        "record_id", "target_uri", "warc_date", "payload_digest", "http_headers"
    )
    version = F.struct("warc_date", "record_id", record_hash.alias("identity"))
    versioned = records.select(
        *[field.split()[0] for field in RECORD_SCHEMA.split(", ")],
        version.alias("version"),
    )
    revisits = checkpoint_as_table(_with_latest_response(_build_timeline(versioned)))
    return _classify_revisits(
        _with_content(revisits.rows, versioned.where(_IS_FULL_RESPONSE))
    )


def _build_timeline(records: DataFrame) -> DataFrame:
    """Return the ``url`` and ``version`` of each full response and each ``revisit``, scanning the archive once."""
    revisit = F.when(
        F.expr(_IS_NOT_MODIFIED),
        F.struct("record_id", "warc_date", "payload_digest", "http_headers"),
    )
    visits = records.where(f"({_IS_FULL_RESPONSE}) OR ({_IS_NOT_MODIFIED})").select(
        "version",
        revisit.alias("revisit"),
        evaluate_once(url=canonical_url(F.col("target_uri"))),
    )
    is_joinable = F.col("url").isNotNull() & F.col("version.warc_date").isNotNull()
    return checkpoint_as_table(
        visits.where(F.col("revisit").isNotNull() | is_joinable)
    ).rows


def _with_latest_response(timeline: DataFrame) -> DataFrame:
    """As-of join each ``revisit`` on ``url`` to the ``version`` of the latest earlier response."""
    is_response = F.col("revisit").isNull()
    # Revisits sort first on timestamp ties, so that they only match strictly earlier responses.
    sort_key = F.struct("version.warc_date", is_response, "version.identity")
    keyed = timeline.withColumns(
        {"order": sort_key, "offered": F.when(is_response, F.col("version"))}
    )
    latest = with_running_max(keyed, "latest", "offered", group="url", order="order")
    return latest.where(~is_response).selectExpr("url", "revisit", "latest AS version")


def _with_content(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to its ``response``. Payloads skip the as-of join and are shuffled only once, here.

    The join is salted against skew: a response with many revisits is replicated to spread them across tasks.
    """
    n_copies = F.ceil(F.count("*") / _REVISITS_PER_COPY).alias("n_copies")
    referenced_versions = checkpoint_as_table(revisits.groupBy("version").agg(n_copies))
    hot_keys = checkpoint_as_table(referenced_versions.rows.where("n_copies > 1"))
    if referenced_versions.fits_broadcast:
        responses = join_lookup(
            responses, referenced_versions, ["version"], "left_semi"
        )
    # Join on top-level columns, because a struct join key would shuffle the grouped payloads again.
    join_keys = [
        F.col("version.identity").alias("identity"),
        F.col("version.warc_date").alias("stored_at"),
    ]
    replicated = (
        join_lookup(responses, hot_keys, ["version"], "left")
        .withColumn("copy", F.expr("explode(sequence(0L, coalesce(n_copies, 1) - 1))"))
        .groupBy(*join_keys, "copy")
        .agg(
            F.max(F.struct("payload_digest", "http_headers", "payload")).alias(
                "response"
            )
        )
    )
    # Revisits without a response match nothing, so they can go to any partition.
    salt = F.expr(
        "IF(version IS NULL, xxhash64(revisit), pmod(xxhash64(revisit), coalesce(n_copies, 1)))"
    )
    salted = join_lookup(revisits, hot_keys, ["version"], "left").select(
        "*", *join_keys, salt.alias("copy")
    )
    return salted.join(replicated, ["identity", "stored_at", "copy"], "left")


def _classify_revisits(pairs: DataFrame) -> DataFrame:
    parsed = pairs.select(
        "*",
        evaluate_once(
            new=_parse_headers(F.col("revisit.http_headers")),
            old=_parse_headers(F.col("response.http_headers")),
        ),
    )
    new, old = F.col("new"), F.col("old")
    validators_match = F.coalesce(
        _digests_match(
            F.col("revisit.payload_digest"), F.col("response.payload_digest")
        ),
        _etags_match(_get_header_value(new, "etag"), _get_header_value(old, "etag")),
        _get_header_value(new, "last-modified")
        == _get_header_value(old, "last-modified"),
        F.when(
            F.coalesce(
                _get_header_value(new, "etag"), _get_header_value(new, "last-modified")
            ).isNotNull(),
            False,
        ),
    )
    outcome = (
        F.when(F.col("version").isNull(), "no_earlier_response")
        .when(validators_match.isNull(), "unvalidated")
        .when(validators_match, "validated")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome").isin("validated", "unvalidated")
    return parsed.withColumn("outcome", outcome).select(
        "revisit.record_id",
        F.col("url").alias("canonical_url"),
        "revisit.warc_date",
        F.col("version.record_id").alias("response_id"),
        F.col("version.warc_date").alias("response_date"),
        "outcome",
        F.when(is_resolved, _merge_headers(old, new)).alias("http_headers"),
        F.when(is_resolved, F.col("response.payload")).alias("payload"),
    )


def _parse_headers(raw_headers: Column) -> Column:
    """Parse headers into structs of lowercase ``name``, ``value`` and ``line``, unfolding continuation lines."""
    unfolded = F.regexp_replace(
        F.coalesce(raw_headers, F.lit("")), r"\r?\n[ \t]++", " "
    )
    lines = F.regexp_extract_all(unfolded, F.lit(r"(?md)^[^\s:]++:[^\r\n]*+"), 0)
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
            line.alias("line"),
        ),
    )


def _get_header_value(headers: Column, name: str) -> Column:
    return F.get(
        F.filter(
            headers, lambda header: (header["name"] == name) & (header["value"] != "")
        ),
        0,
    )["value"]


def _digests_match(new: Column, old: Column) -> Column:
    """Compare digests, returning null if they are not comparable. For a given algorithm, length implies encoding."""
    new, old = (F.translate(F.lower(digest), "-= ", "") for digest in (new, old))
    new_algorithm, old_algorithm = (
        F.regexp_extract(digest, r"\A(\w++):", 1) for digest in (new, old)
    )
    are_comparable = (new_algorithm == old_algorithm) & (F.length(new) == F.length(old))
    return F.when(are_comparable & ~new.isin(_EMPTY_PAYLOAD_DIGESTS), new == old)


def _etags_match(new: Column, old: Column) -> Column:
    """Compare ETags. A strong ``new`` tag matches only the same strong tag; a weak one matches either form."""
    return (new == old) | (new == F.concat(F.lit("W/"), old))


def _merge_headers(old: Column, new: Column) -> Column:
    """Upsert the revisit's updatable headers into the stored headers, replacing all lines with the same name."""
    connection = F.array_join(
        F.filter(new, lambda header: header["name"] == "connection")["value"], ","
    )
    excluded_names = F.concat(
        F.split(F.lower(connection), r"\s*,\s*"),
        F.lit(_HOP_BY_HOP_HEADERS + _BODY_HEADERS),
    )
    updates = F.filter(
        new, lambda header: ~F.array_contains(excluded_names, header["name"])
    )
    unchanged = F.filter(
        old, lambda header: ~F.array_contains(updates["name"], header["name"])
    )
    return F.array_join(F.concat(unchanged["line"], updates["line"]), "\r\n")
