"""Detect and redact credentials, using a trigram index to prefilter the documents for each rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    column_named,
    deduplicate_by_key,
    select_valid_texts,
    unused_name,
)
from tickloom.llm.trigrams import (
    MATCH_ALL,
    search,
    build_trigram_index,
    build_trigram_query,
)
from tickloom.workspace import broadcast_if_small, materialize

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost, non-overlapping `pattern` matches whose `group` has at least `min_length` characters.

    The pattern uses Java regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret with `doc_id`, `rule_no`, `kind`, `start`, `end`, `byte_start` and `byte_end`.

    `start` and `end` are code point offsets. End offsets are exclusive, and matches from different rules
    may overlap. Each rule runs on the documents matching its trigram query, or on all documents if it has
    no required trigram. `postings` may be a stored `build_trigram_index` result for the same documents.

    Null and empty texts produce no matches, and long texts are not truncated. Rows with a null ID are
    dropped, and duplicate IDs keep the greatest text. Other columns are ignored. Empty input returns no rows.
    """
    texts = select_valid_texts(documents)
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    candidates = broadcast_if_small(
        search(build_trigram_index(texts) if postings is None else postings, queries)
    )
    rule_matches = [
        _extract_matches(
            rule, F.array_contains("hits", i) if i in queries else F.lit(True)
        )
        for i, rule in enumerate(rules)
    ]
    # Spark returns match text without offsets, so derive them from a running sum of gap and match lengths.
    running_window = Window.partitionBy("doc_id", "rule_no").orderBy("match_no")
    return (
        texts.join(candidates, "doc_id", "left")
        .select(
            "doc_id", F.posexplode(F.array(*rule_matches)).alias("rule_no", "matches")
        )
        .select("doc_id", "rule_no", F.posexplode("matches").alias("match_no", "match"))
        .selectExpr(
            "doc_id",
            "rule_no",
            "match_no",
            "length(match.value) AS value_length",
            "length(match.text) AS n_chars",
            "length(match.gap) AS gap_chars",
            "octet_length(match.text) AS n_bytes",
            "octet_length(match.gap) AS gap_bytes",
        )
        .withColumn("end", F.expr("sum(gap_chars + n_chars)").over(running_window))
        .withColumn("byte_end", F.expr("sum(gap_bytes + n_bytes)").over(running_window))
        .filter(
            F.col("value_length")
            >= F.lit([rule.min_length for rule in rules])[F.col("rule_no")]
        )
        .withColumn("kind", F.lit([rule.kind for rule in rules])[F.col("rule_no")])
        .withColumns(
            {
                "start": F.expr("end - n_chars"),
                "byte_start": F.expr("byte_end - n_bytes"),
            }
        )
        .select("doc_id", "rule_no", "kind", "start", "end", "byte_start", "byte_end")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = REDACTED,
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, merging overlapping matches.

    If `length_column` exists, it is recomputed for redacted texts. Other columns and rows without
    secrets (including null texts) are unchanged. Null and duplicate IDs are handled as in `find_secrets`.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("byte_start", "rule_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_col = unused_name("gaps")
    tail_col = unused_name("tail")
    retained_spans = (
        find_secrets(documents, rules)
        .withColumn("covered", F.max("byte_end").over(preceding_window))
        .withColumn(
            "gap",
            F.expr(
                "IF(byte_start < covered, NULL, struct(zeroifnull(covered) AS a, byte_start AS b))"
            ),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("gap")).alias(gaps_col),
            F.max("byte_end").alias(tail_col),
        )
    )
    retained_spans = materialize(retained_spans, "kept-parts")
    deduplicated = deduplicate_by_key(documents)
    # Shuffle only the documents that need redaction for the join with their spans.
    affected_ids = broadcast_if_small(retained_spans.select("doc_id"))
    segments = F.expr(
        f"transform(array(binary(text)), data -> array_append("
        f"transform({gaps_col}, gap -> string(substring(data, gap.a + 1, gap.b - gap.a))), "
        f"string(substring(data, {tail_col} + 1))))[0]"
    )
    redacted = (
        deduplicated.join(affected_ids, "doc_id", "left_semi")
        .join(retained_spans.hint("shuffle_hash"), "doc_id")
        .withColumn("text", F.array_join(segments, placeholder))
        .withColumn(length_column, F.length("text"))
    )
    columns = [column_named(name) for name in documents.columns]
    return (
        deduplicated.join(affected_ids, "doc_id", "left_anti")
        .select(*columns)
        .union(redacted.select(*columns))
    )


def _extract_matches(rule: SecretRule, is_candidate: Column) -> Column:
    """Extract each match's `text`, preceding `gap` and captured `value`, or null if the rule does not match."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("text"),
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return F.when(is_candidate, F.when(F.col("text").rlike(rule.pattern), matches))
