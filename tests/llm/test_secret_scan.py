"""Test the indexed secret scan against a brute-force regex scan. All credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    get_texts_by_id,
    write_documents,
)
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm.corpus import select_valid_texts
from tickloom.llm.reports import secret_spans
from tickloom.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from tickloom.llm.trigrams import (
    MATCH_ALL,
    search,
    build_trigram_index,
    build_trigram_query,
)

# Maps each generic secret kind to (regex, capture group to length-check, minimum length).
GENERIC_RULE_SPECS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
KNOWN_FORMAT_SECRETS = [
    "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
    "ghp_" + "X" * 36,
    "xoxb-" + "0-" * 6,
    "sk_live_" + "X" * 16,
    "AIza" + "X" * 35,
    "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "Bearer " + "X" * 20,
    "db://user:madeup@host",
]
FRAGMENTS = "PassWord passwd api_key APIKEY token toKen ſecret = : ' AKIA XYZ789XYZ 0123abcd é \U0001f600".split()
PATTERN_STRATEGY = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "abc",
            "cba",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            "é",
        ]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{4}"])
    ),
    max_leaves=8,
)


def make_rows_with_secrets():
    rng = Random(1)
    random_texts = ["".join(rng.choices([*FRAGMENTS, " "], k=40)) for _ in range(300)]
    long_text = (
        f"{'x' * 65_532} AKIA{'Q' * 14} {generate_text(0, 9000)} secret: 'abcdefghijkl'"
    )
    chained_assignment = "token=token ='abcdefghijkl'"
    return [
        *make_edge_case_rows(),
        *enumerate(
            [
                *random_texts,
                " ".join(KNOWN_FORMAT_SECRETS),
                long_text,
                chained_assignment,
            ]
        ),
    ]


def find_expected_spans(text, rules=RULES):
    return sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def expected_report(rows):
    generic_rules = [
        SecretRule(kind, *definition) for kind, definition in GENERIC_RULE_SPECS.items()
    ]
    for doc_id, text in get_texts_by_id(rows).items():
        generic_spans = find_expected_spans(text, generic_rules)
        generic_spans_str, all_spans_str = (
            ",".join(f"{s[2]}:{s[0]}:{s[3]}" for s in spans)
            for spans in (generic_spans, find_expected_spans(text))
        )
        counts = (
            sum(span[2] == kind for span in generic_spans)
            for kind in GENERIC_RULE_SPECS
        )
        yield doc_id, *counts, sha256(
            generic_spans_str.encode()
        ).hexdigest(), all_spans_str


def matches_query(text, query):
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERN_STRATEGY)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = Random(0)
    query = build_trigram_query(pattern)
    for text in (
        "".join(rng.choices(["a", "B", "c", "ab", "abc", "cba", "é"], k=6))
        for _ in range(100)
    ):
        assert not (match := re.search(pattern, text)) or matches_query(match[0], query)


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert not matches_query("api key", build_trigram_query("api_?key"))
    for pattern in (
        "abc|x",
        "(abc)*",
        r"\p{L}abc",
        "[a[b]]cde",
        "[a-z&&b]cde",
        "(?iu)secret",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_persisted_index_selects_candidates_for_verification(spark, tmp_path):
    documents = create_documents_df(
        spark,
        [(1, "KEY-1234"), (2, "key- only"), (3, "key ey- apart"), (4, "key alone")],
    )
    build_trigram_index(select_valid_texts(documents)).write.parquet(
        f"{tmp_path}/index"
    )
    postings = spark.read.parquet(f"{tmp_path}/index")
    rules = [SecretRule("key", r"KEY-\d+")]
    assert_same_rows(
        search(postings, {0: build_trigram_query(rules[0].pattern)}),
        [(1, [0]), (2, [0]), (3, [0])],
    )
    assert collect_rows(find_secrets(documents, rules, postings)) == [
        (1, 0, "key", 0, 8, 0, 8)
    ]
    assert find_secrets(documents, rules, postings.filter("doc_id != 1")).isEmpty()
    assert (
        find_secrets(
            documents, [SecretRule("digits", r"\d+")], postings.limit(0)
        ).count()
        == 1
    )


def test_sample_documents_are_scanned_natively(spark, assert_native):
    result = assert_native(secret_spans(spark, get_sample_dir()))
    assert_same_rows(
        result, expected_report(read_sample_rows("documents", "doc_id", "text"))
    )


def test_handles_edge_case_rows_and_all_secret_kinds(spark, tmp_path):
    result = collect_rows(
        secret_spans(spark, write_documents(spark, tmp_path, make_rows_with_secrets()))
    )
    assert_same_rows(result, expected_report(make_rows_with_secrets()))
    assert set(re.findall("[a-z_]+", "".join(row[-1] for row in result))) == {
        rule.kind for rule in RULES
    }


def test_redaction_merges_overlapping_secrets_and_preserves_other_data(spark):
    def redact_text(text):
        parts, covered_end = [], 0
        for start, _, _, end in find_expected_spans(text):
            if start >= covered_end:
                parts.append(text[covered_end:start])
            covered_end = max(covered_end, end)
        return "[REDACTED]".join([*parts, text[covered_end:]])

    documents = create_documents_df(spark, make_rows_with_secrets()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    result = redact_secrets(documents)
    assert result.dtypes == documents.dtypes
    texts = {
        doc_id: redact_text(text)
        for doc_id, text in get_texts_by_id(make_rows_with_secrets()).items()
    } | {1001: None}
    expected = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.select("doc_id", "text", "n_chars", "data"), expected)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(create_documents_df(spark, [])).isEmpty()
