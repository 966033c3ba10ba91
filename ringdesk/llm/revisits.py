"""Resolve not-modified revisit records in a web archive to their original responses.

When a server returns 304, a crawler stores a revisit record without a payload. Its content is that
of the latest earlier full response for the same URL, provided that the validators match, with the
headers updated according to HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join excludes payloads. It works on one row per URL and timestamp and sorts each URL in
hourly buckets, so even a URL with a third of all captures does not cause skew. Payloads are then
shuffled once, in a join that is salted where many revisits share a response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, false_if_null, alias_columns
from ringdesk.llm.columns import let
from ringdesk.operators.joins import lookup, salted_join
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.sources.scratch import materialize_table

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
TIME_BUCKET_SECONDS = 3600

# Query parameters used only for visitor tracking.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
URL_PATTERN = (
    r"(?is)^\s*([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]*)([^?#\s]*)\??([^#\s]*)"
)

# Hop-by-hop headers, and headers that describe the stored payload.
CONNECTION_HEADERS = (
    """connection keep-alive proxy-authenticate proxy-authentication-info
    proxy-authorization proxy-connection te trailer upgrade""".split()
)
PAYLOAD_HEADERS = (
    """content-digest content-encoding content-length content-md5 content-range
    content-type transfer-encoding""".split()
)


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    User info, `www.`, default ports, fragments and tracking parameters are removed. The host is
    lowercased, query parameters are sorted, and http and https are treated as equivalent.
    """
    escaped_url = F.replace(F.trim(url), F.lit(" "), F.lit("%20"))
    scheme, authority, path, query = (
        F.regexp_extract(escaped_url, URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.lower(F.concat(scheme, F.lit("://"), authority))
    origin = F.regexp_replace(origin, r"^(?:(http:.*):80|(https:.*):443)$", "$1$2")
    origin = F.regexp_replace(origin, r"^https?://(www\.)?|\.$", "")
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.concat_ws("&", F.sort_array(parameters)), F.lit(""))
    base_url = F.concat(origin, F.coalesce(F.nullif(path, F.lit("")), F.lit("/")))
    return F.when(authority != "", F.concat_ws("?", base_url, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for each not-modified revisit in the output of `warc.parse_records`.

    Each row has `record_id`, `target_uri`, `canonical_url` and `warc_date`, the `original_id` and
    `original_date` of the latest strictly earlier response with status 200 that is not truncated,
    and an `outcome`:

    * `resolved`: the ETags match or, if the revisit has none, the Last-Modified values match,
      or neither record has a validator. Only then are the merged `headers` and the `payload` set.
    * `validator_mismatch`: the server validated a different version from the stored one.
    * `unverified`: the two records have no validator to compare.
    * `no_earlier_response`, and `malformed` for a revisit without a parseable URL or date.

    Responses with the same timestamp are tie-broken by highest id, then by content hash. Duplicate
    responses count once, while duplicate revisits each produce a row. Ids may be null, null headers
    are treated as empty, a response without a payload is incomplete, and other columns are ignored.
    Payloads are never truncated, and empty input returns an empty DataFrame.
    """
    warc_type = F.col("warc_type")
    status = F.col("http_status")
    has_full_payload = ~false_if_null(F.col("truncated")) & F.col("payload").isNotNull()
    is_full_response = (warc_type == "response") & (status == 200) & has_full_payload
    is_not_modified = F.coalesce(
        F.col("profile").endswith(NOT_MODIFIED_PROFILE), status == 304
    )
    hash_columns = ("target_uri", "warc_date", "headers", "payload")
    # Use a string key: a struct would be cast for the join, causing a second payload shuffle.
    content_hash = F.concat_ws(
        ":",
        F.hex(F.xxhash64(*hash_columns)),
        F.hex(F.xxhash64(F.lit(1), *hash_columns)),
    )
    headers = F.coalesce("headers", F.array())

    captures = materialize_table(
        records.select(
            "record_id",
            "target_uri",
            "warc_date",
            *alias_columns(
                canonical_url=canonical_url("target_uri"),
                etag=_get_header(headers, "etag"),
                modified=_get_header(headers, "last-modified"),
                content=F.when(is_full_response, content_hash),
                updates=F.when((warc_type == "revisit") & is_not_modified, headers),
            ),
        )
    )
    revisits = captures.dropna(subset="updates").drop("content")
    resolutions = lookup(
        revisits, _find_latest_prior_responses(captures), ["canonical_url", "warc_date"]
    )
    # Give unresolved revisits unique join keys that match nothing, to avoid null-key skew.
    unmatched_key = F.monotonically_increasing_id().cast("string")
    resolutions = materialize_table(
        resolutions.withColumn(
            "outcome", _resolution_status(F.col("original"))
        ).withColumn(
            "content",
            F.when(F.col("outcome") == "resolved", F.col("original.content")).otherwise(
                unmatched_key
            ),
        )
    )
    payloads = (
        records.filter(warc_type == "response")
        .select(*alias_columns(content=content_hash, stored=headers), "payload")
        .dropDuplicates(["content"])
    )
    return salted_join(resolutions, payloads, ["content"]).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        *alias_columns(
            original_id=F.col("original.record_id"),
            original_date=F.col("original.warc_date"),
        ),
        "outcome",
        _merge_headers(F.col("stored"), F.col("updates")).alias("headers"),
        "payload",
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0).value


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the latest earlier full response as `original` for each revisited URL and timestamp."""
    response = F.struct("warc_date", "record_id", "content", "etag", "modified")
    url_timestamps = (
        captures.dropna(subset=["canonical_url", "warc_date"])
        .groupBy("canonical_url", "warc_date")
        .agg(
            F.max(F.when(F.col("content").isNotNull(), response)).alias("response"),
            F.max(F.col("updates").isNotNull()).alias("revisited"),
        )
    )
    time_bucket = F.floor(F.unix_seconds("warc_date") / TIME_BUCKET_SECONDS)
    latest_response = RunningAggregate(F.max, "response", exclusive=True)
    return (
        with_running_aggregates(
            url_timestamps,
            ["canonical_url"],
            "warc_date",
            time_bucket,
            original=latest_response,
        )
        .filter("revisited")
        .select("canonical_url", "warc_date", "original")
    )


def _resolution_status(original: Column) -> Column:
    etag = F.col("etag")
    last_modified = F.col("modified")
    # A weak ETag matches its weak or strong form, whereas a strong ETag matches only the strong form.
    etag_matches = (etag == original.etag) | (
        etag == F.concat(F.lit("W/"), original.etag)
    )
    validators_match = F.when(etag.isNotNull(), etag_matches).otherwise(
        last_modified == original.modified
    )
    has_no_validators = F.coalesce(
        etag, last_modified, original.etag, original.modified
    ).isNull()
    return (
        F.when(
            F.col("canonical_url").isNull() | F.col("warc_date").isNull(), "malformed"
        )
        .when(original.isNull(), "no_earlier_response")
        .when(validators_match | has_no_validators, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverified")
    )


def _merge_headers(stored_headers: Column, updates: Column) -> Column:
    """Upsert the headers that a 304 response may update into the stored headers."""

    def drop_headers(headers: Column, names: Column) -> Column:
        connection_options = F.lower(
            F.coalesce(_get_header(headers, "connection"), F.lit(""))
        )
        excluded = F.concat(
            names, F.lit(CONNECTION_HEADERS), F.split(connection_options, r"\s*,\s*")
        )
        return let(
            excluded,
            lambda excluded_names: F.filter(
                headers,
                lambda header: ~F.array_contains(excluded_names, header["name"]),
            ),
        )

    allowed_updates = drop_headers(updates, F.lit(PAYLOAD_HEADERS))
    return let(
        allowed_updates,
        lambda overrides: F.concat(
            drop_headers(stored_headers, overrides["name"]), overrides
        ),
    )
