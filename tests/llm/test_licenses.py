"""Test token automata against equivalent regular expressions, and templates against reworded licenses."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    run_reference_sql,
    get_texts_by_id,
    write_documents,
)
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tickloom.llm.licenses import find_licenses
from tickloom.llm.reports import license_labels
from tickloom.llm.token_automata import EncodedWords, compile_template

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Generates (markup, equivalent regex) pairs over single-letter words.
MARKUP_STRATEGY = st.recursive(
    st.sampled_from(
        [
            ("a ", "a"),
            ("B,", "b"),
            ('<<var;words="0-2">>', ".{0,2}"),
            ('<<var;match="a b|c">>', "(ab|c)"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=3).map(
        lambda parts: tuple(map("".join, zip(*parts)))
    )
    | inner.map(
        lambda part: (f"<<beginOptional>>{part[0]}<<endOptional>>", f"({part[1]})?")
    ),
    max_leaves=5,
)


def render_template(template):
    """Render text that matches the template, using a fictitious copyright holder."""
    text = re.sub(r'<<var;match="([^|"]*)[^>]*>>', r"\1", template.markup)
    return re.sub("<<.*?>>", "", re.sub("<<var.*?>>", "Zed & Daughters", text))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(MARKUP_STRATEGY, MARKUP_STRATEGY)
def test_automaton_finds_maximal_matches(prefix, suffix):
    rng = Random(0)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 9))) for _ in range(30)]
    automaton = compile_template(f"{prefix[0]} c {suffix[0]}")
    pattern = re.compile(f"{prefix[1]}c{suffix[1]}")
    joined = "\n".join(texts)
    candidate_spans = (
        (a, b) for a in range(len(joined)) for b in range(a, len(joined) + 1)[:11]
    )
    matches = {span for span in candidate_spans if pattern.fullmatch(joined, *span)}
    maximal_matches = [
        span
        for span in matches
        if not any(a <= span[0] and span[1] <= b for a, b in matches - {span})
    ]
    words = EncodedWords(
        pa.array([" ".join(text) for text in texts]), sorted(automaton.vocabulary)
    )
    assert list(zip(*automaton.find(words))) == sorted(maximal_matches)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<var>>",
        "<<beginOptional>>a<<endOptional>>",
        "a<<beginOptional>>",
        "a<<b>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup)


def test_matching_ignores_formatting_but_requires_mandatory_wording(spark):
    commented = [
        " * " + render_template(template).swapcase().replace(" ", "\n * ")
        for template in TEMPLATES
    ]
    altered = [
        re.sub(r"(\w+)", r"\1 not", render_template(template), count=1)
        for template in TEMPLATES
    ]
    result = find_licenses(
        create_documents_df(spark, enumerate(commented + altered))
    ).collect()
    matches_by_doc = {
        row.doc_id: {(match.label, match.form) for match in row.matches}
        for row in result
    }
    for index, template in enumerate(TEMPLATES):
        assert (
            template[:2] in matches_by_doc[index]
            and template[:2] not in matches_by_doc[len(TEMPLATES) + index]
        )


def test_overlapping_matches_count_words_once(spark):
    templates = [
        LicenseTemplate("x", "notice", 'a <<var;words="1-2">> c'),
        LicenseTemplate("y", "notice", "c d"),
    ]
    matches = [
        dict(label="x", form="notice", start=1, end=4),
        dict(label="y", form="notice", start=3, end=5),
    ]
    assert collect_rows(
        find_licenses(create_documents_df(spark, [(1, "z a b c d z")]), templates)
    ) == [(1, 6, matches, 4)]
    assert find_licenses(create_documents_df(spark, [])).isEmpty()


def test_sample_mentions_match_reference_sql(spark):
    result = license_labels(spark, get_sample_dir())
    assert_same_rows(
        result.drop("labels", "score"),
        run_reference_sql(license_labels, "license_mentions"),
    )
    detected_labels = {
        labels
        for labels, in collect_rows(
            result.filter("score > 0 AND score <= 1").select("labels")
        )
    }
    assert detected_labels >= {
        "mit",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "reserved",
    }


def test_handles_edge_case_rows_and_mentions(spark, tmp_path):
    mentions = [
        "CC-BY cc_by;cc\n\nBY",
        "cc",
        "by",
        "écc by cc by",
        "General Public Licenses",
        "cc cc by by",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(mentions),
        (9, generate_text(1, 30_000) + " ALL rights (reserved)"),
    ]
    expected = []
    for doc_id, text in get_texts_by_id(rows).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        labels_by_offset = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                ",".join(sorted(set(labels_by_offset.values()))),
            )
        )
    assert_same_rows(
        license_labels(spark, write_documents(spark, tmp_path, rows)).drop(
            "labels", "score"
        ),
        expected,
    )
