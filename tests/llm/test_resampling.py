"""Test importance resampling: feature counts, sampling distribution and accuracy on held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    get_texts_by_id,
)
from tests.support.compare import collect_rows
from tickloom.llm.corpus import read_documents, read_table
from tickloom.llm.reports import quality_sample
from tickloom.llm.resampling import (
    NgramModels,
    fit_models,
    hashed_features,
    resample,
    select_by_labels,
)


def extract_features(text, bits=40):
    return hashed_features(pa.array([text]), bits)[1]


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_unigram_and_bigram_hashes_are_distinct_and_position_independent():
    texts = [generate_text(seed, 200) for seed in range(5)] + [
        "",
        "a" * 40 + "b" + "a" * 40,
        "a" * 81,
        "a\tb\na b",
    ]
    row_indices, (unigram_hashes, bigram_hashes, *_) = hashed_features(
        pa.array(texts), 40
    )
    assert row_indices.tolist() == [
        index for index, text in enumerate(texts) for _ in text.split()
    ]
    expected_bigrams = [
        bigram for text in texts for bigram in zip([None, *text.split()], text.split())
    ]
    for hashes, values in (
        (unigram_hashes, [word for _, word in expected_bigrams]),
        (bigram_hashes, expected_bigrams),
    ):
        assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


def test_models_and_weights_match_reference_counts(spark):
    texts = get_texts_by_id(make_edge_case_rows())
    documents = create_documents_df(spark, make_edge_case_rows())
    counts = {
        doc_id: np.bincount(extract_features(text, 10).ravel(), minlength=1024)
        for doc_id, text in texts.items()
    }
    models = fit_models(
        documents,
        create_labels_df(spark, [(1008, 1), (1008, 1), (1005, 1), (7, 1)]),
        feature_bits=10,
    )
    assert (models.raw == sum(counts.values())).all() and (
        models.target == counts[1008] + counts[1005]
    ).all()

    result = sorted(
        resample(documents, models, 0.5).collect(), key=lambda row: row.rank
    )
    weights = {
        doc_id: count @ models.log_ratios() if count.any() else -math.inf
        for doc_id, count in counts.items()
    }
    assert {row.doc_id: row.log_weight for row in result} == pytest.approx(weights)
    assert result == sorted(result, key=lambda row: (-row.sample_key, row.doc_id))
    assert [(row.rank, row.kept) for row in result] == [
        (rank, rank < 6) for rank in range(11)
    ]


def test_small_sample_is_proportional_to_weights(spark):
    target, raw = np.full((2, 1024), 10**9)
    target[extract_features("heavy", 10)[0]] *= 3
    rows = [(doc_id, "heavy" if doc_id % 2 else "light") for doc_id in range(40_000)]
    sampled_df = resample(
        create_documents_df(spark, rows), NgramModels(target, raw), 0.025
    ).filter("kept")
    sample_counts = Counter(
        doc_id % 2 for doc_id, in collect_rows(sampled_df.select("doc_id"))
    )
    assert sample_counts.total() == 1000 and sample_counts[1] == pytest.approx(
        750, abs=50
    )


def test_predicts_held_out_labels(spark):
    sf_dir = get_sample_dir("sf0.1")
    training_labels = read_table(spark, sf_dir, "labels").filter("doc_id % 2 = 0")
    result = select_by_labels(read_documents(spark, sf_dir), training_labels)
    predictions = dict(collect_rows(result.select("doc_id", "kept")))
    labels = read_sample_rows("labels", "doc_id", "quality", scale="sf0.1")
    confusion_matrix = Counter(
        (quality, predictions[doc_id]) for doc_id, quality in labels if doc_id % 2
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_report_is_deterministic_and_keeps_high_quality_documents(spark):
    first_run, second_run = (
        sorted(collect_rows(quality_sample(spark, get_sample_dir()))) for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == len(
        read_sample_rows("documents", "doc_id")
    )
    predictions = {row[0]: row[-1] for row in first_run}
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality in read_sample_rows("labels", "doc_id", "quality")
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (1004, None), (7, 0), (1005, 1)], [(1004, 0), (1004, 1)]]
)
def test_uninformative_labels_keep_all_documents(spark, labels):
    result = select_by_labels(
        create_documents_df(spark, make_edge_case_rows()),
        create_labels_df(spark, labels),
    )
    assert collect_rows(result.select("kept")) == [(True,)] * 11


def test_handles_empty_and_all_blank_input(spark):
    labels = create_labels_df(spark, [(1, 1)])
    assert select_by_labels(create_documents_df(spark, []), labels).isEmpty()
    assert collect_rows(
        select_by_labels(create_documents_df(spark, [(1, None)]), labels)
    ) == [(1, -math.inf, -math.inf, 0, True)]
