"""Column expressions for URL canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. User info and the fragment are matched but not captured.
_URL_PATTERN = (
    r"(?s)\A\s*+<?([A-Za-z][A-Za-z0-9+.-]*+)://(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s>]++)(?::0*([0-9]*+))?"
    r"(/[^?#]*?)?(?:\?([^#]*?))?(?:#.*?)?>?\s*+\z"
)
_DEFAULT_PORTS = ("http:80", "https:443")
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z_]++|gclid|fbclid|msclkid)(?:=|\z)"
# Percent-encoded unreserved characters (letters, digits and ``-._~``), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"\A(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, normalises percent-encoding, resolves dot segments and sorts query parameters
    by name. Removes angle brackets, user info, default ports, tracking parameters and the fragment.
    """
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    scheme = F.lower(scheme)
    has_port = (port != "") & ~F.concat(scheme, F.lit(":"), port).isin(*_DEFAULT_PORTS)
    authority = F.concat_ws(
        ":", F.rtrim(F.lower(host), F.lit(".")), F.when(has_port, port)
    )
    base_url = F.concat(
        scheme, F.lit("://"), authority, _remove_dot_segments(_normalise_escapes(path))
    )
    return F.when(
        scheme != "",
        F.concat_ws(
            "?",
            base_url,
            F.nullif(_sort_query_params(_normalise_escapes(query)), F.lit("")),
        ),
    )


def _normalise_escapes(component: Column) -> Column:
    def normalise_chunk(chunk: Column, index: Column) -> Column:
        hex_code = F.upper(F.left(chunk, F.lit(2)))
        rest = F.substr(chunk, F.lit(3))
        return (
            F.when(index == 0, chunk)
            .when(
                hex_code.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .when(hex_code.rlike("[0-9A-F]{2}"), F.concat(F.lit("%"), hex_code, rest))
            .otherwise(F.concat(F.lit("%"), chunk))
        )

    return F.array_join(F.transform(F.split(component, "%"), normalise_chunk), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.array_size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    # A path that is empty or ends in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(\A|/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("ARRAY<STRING>"), apply_segment), "/"
    )


def _sort_query_params(query: Column) -> Column:
    """Drop empty and tracking parameters and sort by name. Repeated names keep their order, which may matter."""
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed_params = F.transform(
        params,
        lambda param, index: F.struct(
            F.substring_index(param, "=", 1), index, param.alias("text")
        ),
    )
    return F.array_join(F.sort_array(keyed_params)["text"], "&")
