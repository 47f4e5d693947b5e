"""Extract records from the response log of a paginated JSON API.

A log has ``response_id``, ``endpoint``, ``request_url``, ``requested_at``, ``http_status`` and
``body``. A valid body is ``{"count": ..., "next": ..., "results": [records]}``.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import with_column_evaluated_once
from quayside.operators.ranking import get_latest_records

NO_FIELDS = "struct<>"
# Record type that keeps every field, regardless of its JSON type.
ANY_FIELDS = "map<string, variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Consumes whole strings, integers and punctuation, then captures a number Spark would reformat.
_FRACTIONAL_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)
# A random sentinel, so that it cannot collide with text in a response body.
NUMBER_MARKER = uuid.uuid4().hex


def build_string_fields_ddl(names: Iterable[str]) -> str:
    """Build the DDL for reading the given record fields as strings."""
    return ", ".join(f"{name} string" for name in names)


def quote_fractional_numbers(json: Column, prefix: str = "") -> Column:
    """Quote fractional numbers, with an optional prefix, so string fields keep the original text.

    Otherwise Spark parses them as doubles, and ``1.50`` becomes ``1.5``.
    """
    return F.regexp_replace(json, _FRACTIONAL_NUMBER_PATTERN, f'$1"{prefix}$2"')


def parse_envelopes(
    responses: DataFrame, record_type: str = NO_FIELDS, *, strict: bool = False
) -> DataFrame:
    """Parse each response body once, reading only the record fields in ``record_type``.

    Adds ``outcome`` (``timeout``, ``http_error``, ``bad_json``, ``no_results``, ``empty`` or
    ``ok``) and ``good``, which marks the last two as valid. Valid responses also get ``records``,
    ``declared_count`` and ``next_url``. With ``strict``, any other response fails the job.

    Numbers in string fields keep their original text, and array fields holding a non-array value
    become null. For duplicate keys, the last value is used.
    """
    status = F.col("http_status")
    is_valid = F.col("good")
    body = F.when(status < 400, F.col("body"))
    if record_type not in (NO_FIELDS, ANY_FIELDS):
        body = quote_fractional_numbers(body)
    # Spark ignores trailing content after a JSON value. Wrap the body in an array that ends with
    # a sentinel to force it to parse everything.
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',{{"seal":"{NUMBER_MARKER}"}}]'))
    envelope_ddl = (
        f"count variant, next variant, results array<{record_type}>, seal string"
    )
    parsed = F.from_json(
        F.concat(F.lit(f'{{"values_{NUMBER_MARKER}":'), wrapped_body, F.lit("}")),
        f"values_{NUMBER_MARKER} array<struct<{envelope_ddl}>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    values = F.col(f"_parsed.values_{NUMBER_MARKER}")
    # Spark flags both syntax errors and type mismatches as corrupt records. Reparse only the
    # flagged bodies, reading just the sentinel, to distinguish the two.
    sentinels = F.when(F.isnull("_parsed.misfit"), values["seal"]).otherwise(
        F.from_json(wrapped_body, "array<struct<seal string>>", _STRICT_JSON_OPTIONS)[
            "seal"
        ]
    )
    envelope = F.get(values, 0)
    results = envelope["results"]
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .when(
            envelope.isNull() | ~F.get(sentinels, 1).eqNullSafe(NUMBER_MARKER),
            "bad_json",
        )
        .when(results.isNull() | F.exists(results, F.isnull), "no_results")
        .when(F.array_size(results) == 0, "empty")
        .otherwise("ok")
    )
    parsed_responses = (
        with_column_evaluated_once(responses, "_parsed", parsed)
        .withColumn("outcome", outcome)
        .withColumn("good", F.col("outcome").isin("ok", "empty"))
    )
    if strict:
        message = F.format_string(
            "Response %s has no records: %s", "response_id", "outcome"
        )
        parsed_responses = parsed_responses.where(
            F.assert_true(is_valid, message).isNull()
        )
    return parsed_responses.withColumns(
        {
            "records": F.when(is_valid, results),
            "declared_count": F.when(
                is_valid, _cast_if_type_matches(envelope["count"], "BIGINT")
            ),
            "next_url": F.when(
                is_valid, _cast_if_type_matches(envelope["next"], "STRING")
            ),
        }
    ).drop("_parsed")


def select_best_response_per_page(
    responses: DataFrame, record_type: str = NO_FIELDS
) -> DataFrame:
    """Return one parsed response per page: the latest valid one, or else the latest failure."""
    return get_latest_records(
        parse_envelopes(responses, record_type),
        ["endpoint", "request_url"],
        ["good", "requested_at", "response_id"],
    )


def get_endpoint_pages(
    responses: DataFrame, endpoint: str, fields_ddl: str = ""
) -> DataFrame:
    """Return the best response for each page of an endpoint, parsing records as ``fields_ddl``."""
    return select_best_response_per_page(
        responses.where(F.col("endpoint") == endpoint), f"struct<{fields_ddl}>"
    )


def records_of(parsed_responses: DataFrame) -> DataFrame:
    """Explode to one row per record, with ``response_id`` and a one-based ``record_no`` in it."""
    return parsed_responses.select("response_id", F.posexplode("records")).select(
        "response_id", (F.col("pos") + 1).alias("record_no"), "col.*"
    )


def newest_records(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest record per ``url`` by ``edited``, dropping records where either is null."""
    valid_records = records_of(parsed_responses).dropna(subset=["url", "edited"])
    return get_latest_records(
        valid_records, ["url"], ["edited", "response_id", "record_no"]
    ).drop("record_no")


def _cast_if_type_matches(value: Column, dtype: str) -> Column:
    return F.when(F.schema_of_variant(value) == dtype, value.try_cast(dtype))
