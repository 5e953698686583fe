"""Profiles the keys and JSON types in audit payloads to detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.payload import is_valid_payload, parse_payload, get_payload
from tracekiln.operators.ordered import with_group_totals

# Prefix added to every JSON string so that "1" and 1 stay distinct when both are parsed as text.
_STRING_PLACEHOLDER = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# JSON type -> possible first characters after prefixing. Any other character indicates a number.
_JSON_TYPE_INITIALS = {
    "null": "n",
    "boolean": "tf",
    "string": _STRING_PLACEHOLDER,
    "array": "[",
    "object": "{",
}


def profile_payloads(raw_logs: DataFrame) -> DataFrame:
    """Count valid payloads per log, top-level key and JSON type, with first and last seen times.

    `raw_logs` comes from `read_validated_logs`. For duplicate keys, only the last value is counted.
    """
    # Append a null sentinel key to each payload. Its count gives the total payloads per log.
    exploded_keys = F.posexplode(F.array_append("keys", None)).alias(
        "place", "payload_key"
    )
    later_keys = F.slice("keys", F.col("place") + 2, F.size("keys"))
    json_type = _type_name(F.col("types").substr(F.col("place") + 1, F.lit(1)))
    counts = (
        _aggregate_by_schema(raw_logs)
        .select("*", exploded_keys)
        .where(~F.array_contains(later_keys, F.col("payload_key")).eqNullSafe(True))
        .groupBy("log_name", "payload_key", json_type.alias("json_type"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    payload_count = F.sum(F.when(~all_not_null("payload_key"), F.col("row_count")))
    return (
        with_group_totals(counts, ["log_name"], payloads=payload_count)
        .where(all_not_null("payload_key"))
        .select(
            "log_name",
            F.substr("payload_key", F.lit(len(_STRING_PLACEHOLDER) + 1)).alias(
                "payload_key"
            ),
            "json_type",
            "row_count",
            (F.col("row_count") / F.col("payloads")).alias("share"),
            "first_seen",
            "last_seen",
        )
    )


def _aggregate_by_schema(raw_logs: DataFrame) -> DataFrame:
    """Pre-aggregate payloads by `keys` and `types` to avoid exploding the keys of every row."""
    prefixed_json = F.regexp_replace(
        "data", _STRING_PATTERN, f'"{_STRING_PLACEHOLDER}$1'
    )
    parsed = raw_logs.select(
        F.concat_ws(".", "log_name", "source_table").alias("log_name"),
        "audit_changed_at",
        F.explode(F.array(parse_payload(prefixed_json, members=None))).alias("parsed"),
    )
    payload = get_payload(F.col("parsed"))
    first_chars = F.transform(F.map_values(payload), lambda value: value.substr(1, 1))
    type_codes = F.translate(
        F.array_join(first_chars, "", "n"), "123456789f", "000000000t"
    )
    return (
        parsed.where(is_valid_payload(F.col("parsed")))
        .groupBy(
            "log_name", F.map_keys(payload).alias("keys"), type_codes.alias("types")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("audit_changed_at").alias("first_seen"),
            F.max("audit_changed_at").alias("last_seen"),
        )
    )


def _type_name(type_code: Column) -> Column:
    cases = (
        F.when(type_code.isin(*chars), name)
        for name, chars in _JSON_TYPE_INITIALS.items()
    )
    return F.coalesce(*cases, F.lit("number"))
