from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capshare.llm import substring_dedup
from capshare.llm.documents import select_keyed_texts, with_doc_id
from capshare.llm.substring_dedup import (
    GEAR,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_duplicate_spans,
)
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def split_chunks(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(find_chunk_boundaries(data, 20))]


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


@settings(database=None, deadline=None)
@given(st.text(), st.integers(1, 300))
def test_chunks_are_valid_utf8_with_bounded_length(text, repeats):
    chunks = split_chunks(text * repeats)
    assert "".join(chunk.decode() for chunk in chunks) == text * repeats
    assert max(map(len, chunks)) < 250


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2_000)
    assert (
        len(
            set(split_chunks(text))
            - set(split_chunks(f"Shifted! {text[:7000]}inserted{text[7000:]}"))
        )
        <= 5
    )


def test_deduplication_matches_sequential_reference(spark, many_partitions):
    rows = [
        (i, f"{generate_text(i, i)} {generate_text(f'p{i % 9}', 20 + i % 70)} {i}")
        for i in range(150)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        duplicate_runs, end = [], 0
        for chunk in split_chunks(text):
            start, end = end, end + len(chunk)
            if chunk in seen:
                duplicate_runs.append(
                    (
                        (
                            duplicate_runs.pop()[0]
                            if duplicate_runs and duplicate_runs[-1][1] == start
                            else start
                        ),
                        end,
                    )
                )
            seen.add(chunk)
        spans = [(lo, hi) for lo, hi in duplicate_runs if hi - lo >= 100]
        remaining_text = text
        for lo, hi in reversed(spans):
            remaining_text = remaining_text[:lo] + remaining_text[hi:]
        expected.append(
            (doc_id, len(text), len(text) - len(remaining_text), spans, remaining_text)
        )
    assert_rows(
        with_doc_id(remove_duplicate_spans(make_documents_df(spark, rows))), expected
    )


def test_detects_duplicate_fifty_word_passages_and_keeps_first_occurrence(spark):
    passages = [generate_text(f"p{i}", 50) for i in range(500)] * 2
    rows = [
        (i, f"{generate_text(i, 40)} {passage} {generate_text(f'e{i}', 9)}")
        for i, passage in enumerate(passages)
    ]
    modified_df = with_doc_id(
        remove_duplicate_spans(make_documents_df(spark, rows))
    ).filter("removed_bytes > 0")
    assert_rows(modified_df.select("doc_id"), [(i,) for i in range(500, 1_000)])


def test_salting_limits_skew_from_frequent_passage(spark, many_partitions):
    passage = generate_text("common", 30)
    docs_df = make_documents_df(
        spark, [(doc_id, passage) for doc_id in [None, *range(5_000)]]
    )
    chunks_df = substring_dedup._build_salted_chunks(
        select_keyed_texts(docs_df).select("doc_key.*", "text"), 20
    )
    assert (
        chunks_df.groupBy("high", "low", "lane").count().filter("count > 500").isEmpty()
    )
    non_empty_df = with_doc_id(remove_duplicate_spans(docs_df)).filter("text != ''")
    assert_rows(non_empty_df.select("doc_id", "text"), [(0, passage)])


@pytest.mark.parametrize(
    ("partitions", "sampled"), [(1, 0.02), (7, 0.02), (3, 0.0), (3, 1.0)]
)
def test_handles_edge_case_rows(spark, monkeypatch, partitions, sampled):
    monkeypatch.setattr(substring_dedup, "SAMPLED_SHARE", sampled)
    long_text = generate_text(1, 60_000)
    multibyte_text = generate_text(2, 100).replace("a", "語")
    rows = [
        (1, long_text),
        (2, long_text),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, "short"),
        (6, "short"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + [(7, multibyte_text)] * 2)
    ).repartition(partitions)
    expected = [
        (1, long_text),
        (2, ""),
        (None, ""),
        (3, ""),
        (4, ""),
        *rows[5:],
        *[(7, multibyte_text)] * 2,
    ]
    assert_rows(
        with_doc_id(remove_duplicate_spans(docs_df)).select("doc_id", "text"), expected
    )


def test_empty_input_produces_empty_output(spark):
    assert_rows(remove_duplicate_spans(make_documents_df(spark, [])), [])
