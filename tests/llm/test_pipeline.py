"""Per-stage and end-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
    write,
    write_documents,
)
from tests.llm.test_simhash import brute_force_simhash as simhash_by_brute_force
from tests.support.compare import group_by_key, collect_rows
from tests.test_shipping import LOAD_WITHOUT_PACKAGE
from tickloom.llm import (
    hamming,
    passages,
    repeats,
    resampling,
    subspace_join,
    token_automata,
    tokens,
)

BENCHMARK_TEXT = generate_text(900, 30)
PARAMETRIZE_STAGES = pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)


@pytest.fixture
def side_tables(tmp_path):
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 300, 2)]
    write(tmp_path, "labels", labels, doc_id=pa.int64(), quality=pa.int32())
    return write(
        tmp_path,
        "benchmark",
        [(1, BENCHMARK_TEXT)],
        item_id=pa.int64(),
        text=pa.string(),
    )


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, side_tables):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(200)}
    texts[11], texts[13] = texts[10], texts[12].replace(" ", "\n")
    texts[21] += f" {BENCHMARK_TEXT}"
    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (11, 13, 21)
    }
    expected[31], texts[31] = (
        f"{texts[31]} [REDACTED] end",
        f"{texts[31]} password=madeupmadeup end",
    )
    low_quality_texts = {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(200, 300)
    }
    write_documents(spark, tmp_path, (texts | low_quality_texts).items())

    chunks = sorted(
        collect_rows(
            corpus_pipeline.run(spark, side_tables).select("doc_id", "start", "ids")
        )
    )
    tokenizer = Tokenizer.from_str(tokens.load_tokenizer_definition())
    decoded = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(chunk[2] for chunk in doc_chunks), "<u4")[
                :-1
            ].tolist()
        )
        for doc_id, doc_chunks in group_by_key(chunks, lambda chunk: chunk[0]).items()
    }
    assert {
        doc_id: text
        for doc_id, text in decoded.items()
        if doc_id not in low_quality_texts
    } == expected
    assert len(decoded.keys() & low_quality_texts.keys()) < 10


@PARAMETRIZE_STAGES
def test_stage_handles_edge_case_rows(spark, side_tables, name, stage):
    documents = create_documents_df(spark, make_edge_case_rows())
    result = stage(spark, documents, side_tables)
    expected = set(get_texts_by_id(make_edge_case_rows()))
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == documents.dtypes and set(collect_rows(result)) <= set(
            collect_rows(documents)
        )
    if name == "near_duplicates":
        expected = {
            component_id
            for *_, component_id in simhash_by_brute_force(make_edge_case_rows())
        }
    assert sorted(
        doc_id for doc_id, in collect_rows(result.select("doc_id"))
    ) == sorted(expected)


@PARAMETRIZE_STAGES
def test_stage_handles_empty_input(spark, side_tables, name, stage):
    assert stage(spark, create_documents_df(spark, []), side_tables).isEmpty(), name


def test_executor_helpers_are_pickled_by_value():
    helpers = [
        hamming.PigeonholeSearch,
        passages.ByteWindows(50),
        repeats._route_by_doc_id,
        resampling.hashed_features,
        subspace_join._SubspaceJoin,
        token_automata.compile_template("a"),
        token_automata.EncodedWords,
        tokens.BatchTokenizer,
    ]
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=cloudpickle.dumps(helpers),
        check=True,
    )
