"""Judging URLs by lists of allowed and blocked places, with built-in functions alone.

A rule names a host and a path. It fits that host and all its subdomains if the URL's path starts
with the rule's. So each URL is expanded into the host suffixes and path prefixes that a rule could
spell. These expressions meet the rules in an equi-join on the first 32 bits of their SHA-256
digests, and a hit counts once the whole digests agree. The work for a URL does not grow with the
number of rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, zero_if_null
from tracekiln.llm.corpus import null_to_empty
from tracekiln.operators.joins import broadcast_if_small
from tracekiln.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 64 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8
_BYTES_PER_RULE = 160


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """For each row of `pages`: its id, `url`, `host`, `path`, `rule`, `verdict` and `tidy_rule`.

    The host follows the first `://` and has A to Z in lower case; the path ends before `?` or `#`.
    Both are empty for a null URL or one without `://`. `rule` is the longest rule that fits them as
    they are written. Of equally long rules the one with the longer host wins, then the blocking
    one. `tidy_rule` is the same for the URL without user, port, final dots, escapes and dot
    segments, so that such spellings do not slip past all rules. The verdict is that of `rule`,
    else of `tidy_rule`, else `default`.

    A very long URL is judged whole, but gives no more expressions than the rules have shapes. Null
    and repeated ids pass through, with one result per row. Other columns are not read, and no rows
    give no rows.

    Args:
        rules: `host`, `path` (empty, or starting with a slash) and `verdict`.
    """
    table = materialize(_build_rule_table(rules))
    shape = _collect_rule_stats(table)
    lookup = broadcast_if_small(table, shape["size"], MAX_BROADCAST_BYTES)

    url = null_to_empty("url")
    parts = pages.select(
        F.col(id_column).alias("id"),
        F.col("url").cast("string"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expanded = _explode_url_expressions(
        parts, shape["label_counts"], shape["path_lengths"]
    )
    hits = expanded.join(lookup, _digest_prefix("digest") == F.col("prefix"), "left")
    confirmed = F.array_max(
        F.filter("rules", lambda rule: rule["digest"] == F.col("digest"))
    )
    judged = hits.groupBy(*parts.columns).agg(
        F.max(F.when(F.col("is_written"), confirmed)).alias("written"),
        F.max(F.when(F.col("is_tidy"), confirmed)).alias("tidy"),
        F.count_if(zero_if_null("number") == 0).cast("int").alias("copies"),
    )
    row = F.struct(
        F.col("id").alias(id_column),
        "url",
        "host",
        "path",
        F.col("written.rule").alias("rule"),
        F.coalesce("written.verdict", "tidy.verdict", F.lit(default)).alias("verdict"),
        F.col("tidy.rule").alias("tidy_rule"),
    )
    return judged.select(F.inline(F.array_repeat(row, F.col("copies"))))


def _build_rule_table(rules: DataFrame) -> DataFrame:
    """The `rules` of each digest `prefix`, as structs whose order is their precedence."""
    host = _ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    spelling = F.concat(host, path)
    is_valid = (
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule = F.struct(
        F.length(spelling).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        spelling.alias("rule"),
        "verdict",
        F.sha2(spelling, 256).alias("digest"),
        is_valid.eqNullSafe(True).alias("is_valid"),
    )
    by_prefix = rules.select(rule.alias("rule")).groupBy(
        _digest_prefix("rule.digest").alias("prefix")
    )
    return by_prefix.agg(F.collect_set("rule").alias("rules"))


def _collect_rule_stats(table: DataFrame) -> dict:
    """The size of the rules, and the lengths they come in, which the longest rule bounds."""
    summary = table.select(F.inline("rules")).agg(
        zero_if_null(F.sum(F.octet_length("rule") + _BYTES_PER_RULE)).alias("size"),
        F.collect_set("labels").alias("label_counts"),
        F.collect_set(F.col("length") - F.col("host_length")).alias("path_lengths"),
        F.min(F.when(~F.col("is_valid"), F.col("rule"))).alias("malformed"),
    )
    shape = summary.first().asDict()
    if shape["malformed"] is not None:
        raise ValueError(f"rule {shape['malformed']!r} has a bad host, path or verdict")
    return shape


def _explode_url_expressions(
    parts: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """A row with a `number` and `digest` for each expression of a URL; a blank one for none."""

    def expressions(host: str, path: str) -> Column:
        labels = _filter_at_most(label_counts, F.size(F.split(host, r"\.")))
        hosts = F.transform(
            labels,
            lambda count: F.call_function("substring_index", host, F.lit("."), -count),
        )
        paths = F.transform(
            _filter_at_most(path_lengths, F.length(path)),
            lambda size: F.left(path, size),
        )
        return F.flatten(
            F.transform(
                hosts,
                lambda end: F.transform(paths, lambda start: F.concat(end, start)),
            )
        )

    spelled = parts.withColumns(
        {"tidy_host": _normalize_host(), "tidy_path": _normalize_path()}
    ).select(
        *parts.columns,
        expressions("host", "path").alias("written"),
        expressions("tidy_host", "tidy_path").alias("tidy"),
    )
    each = F.posexplode_outer(F.array_union("written", "tidy")).alias(
        "number", "expression"
    )
    return spelled.select("*", each).select(
        *parts.columns,
        "number",
        F.sha2("expression", 256).alias("digest"),
        F.array_contains("written", F.col("expression")).alias("is_written"),
        F.array_contains("tidy", F.col("expression")).alias("is_tidy"),
    )


def _normalize_host() -> Column:
    bare = F.regexp_replace(F.substring_index("host", "@", -1), r":[0-9]*+\z", "")
    return F.btrim(bare, F.lit("."))


def _normalize_path() -> Column:
    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(kept, segment))

    path = F.coalesce(
        F.try_url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "path"
    )
    named = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(named, F.array().cast("array<string>"), step)
    segments = F.when(F.array_contains(named, ".."), resolved).otherwise(named)
    ending = F.when(path.rlike(r"/\.{0,2}\z"), F.lit(""))
    return F.concat(F.lit("/"), F.concat_ws("/", segments, ending))


def _filter_at_most(numbers: list[int], most: Column) -> Column:
    return F.filter(F.lit(numbers).cast("array<int>"), lambda number: number <= most)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _digest_prefix(digest: ColumnOrName) -> Column:
    return F.conv(F.substring(digest, 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")
