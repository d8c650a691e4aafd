"""Detect licence text in documents by exact template matching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import rebatch_by_bytes, build_struct_lists
from tickloom.llm.corpus import select_valid_texts
from tickloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tickloom.llm.token_automata import EncodedWords, compile_template
from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

BATCH_BYTES = 2 << 20
MATCHES_SCHEMA = "ARRAY<STRUCT<label STRING, form STRING, start BIGINT, end BIGINT>>"


def find_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each `doc_id` with `n_words`, `matches` sorted by start, and `n_matched` (words covered by a match).

    Each match has its template's `label` and `form`, and the zero-based word range [`start`, `end`).
    Any changed, added or missing required word prevents a match. If a template's matches are nested,
    only the longest is kept.

    Null and empty texts have no words or matches, and long texts are not truncated. Rows with a null id
    are dropped, and duplicate ids keep the lexicographically greatest text. Other columns are ignored,
    and empty input produces an empty result.
    """
    if not templates:
        raise ValueError("Give at least one template.")
    automata = [compile_template(template.markup) for template in templates]
    vocabulary = sorted(set().union(*(automaton.vocabulary for automaton in automata)))
    labels, forms, _ = map(pa.array, zip(*templates))

    def match_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            words = EncodedWords(batch["text"], vocabulary)
            matches = np.hstack(
                [
                    np.broadcast_arrays(index, *automaton.find(words))
                    for index, automaton in enumerate(automata)
                ]
            )
            template_indices, starts, ends = matches[
                :, np.argsort(matches[1], kind="stable")
            ]
            row_indices = np.searchsorted(words.text_starts, starts, "right") - 1
            running_max_end = np.maximum.accumulate(np.append(0, ends))
            newly_matched = running_max_end[1:] - np.maximum(
                running_max_end[:-1], starts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "matches": build_struct_lists(
                        np.bincount(row_indices, minlength=len(batch)),
                        label=labels.take(template_indices),
                        form=forms.take(template_indices),
                        start=starts - words.text_starts[row_indices],
                        end=ends - words.text_starts[row_indices],
                    ),
                    "n_matched": np.bincount(
                        row_indices, newly_matched, len(batch)
                    ).astype(np.int64),
                }
            )

    return select_valid_texts(documents).mapInArrow(
        match_templates,
        f"doc_id BIGINT, n_words BIGINT, matches {MATCHES_SCHEMA}, n_matched BIGINT",
    )
