from collections import Counter

import pytest
from tokenizers import Tokenizer

from capshare.llm import token_counts
from capshare.llm.queries import TRAINING_TOKENIZER
from capshare.llm.token_counts import COUNTS_SCHEMA, TokenLedger, count_tokens
from capshare.llm.tokenizing import Encoder, get_tokenizer_path
from capshare.runtime import create_inline_df
from capshare.sources.outputs import write_scratch
from tests.helpers import assert_rows, get_final_plan
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def make_counts_df(spark, *rows):
    return create_inline_df(spark, rows, COUNTS_SCHEMA)


def ids(spark, *doc_ids):
    return create_inline_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_totals_match_reference_tokenizer_for_edge_case_rows(spark, ledger):
    rows = [
        (1, generate_text(1, 60_000), "en", "web"),
        (2, None, None, None),
        (3, "", "de", None),
        *[(4, "Twice the same.", "en", "web")] * 2,
        (None, "No id, 語 <|endoftext|>", None, "web"),
    ]
    path = get_tokenizer_path(TRAINING_TOKENIZER)
    encoder = Encoder(path)
    reference_tokenizer = Tokenizer.from_file(path)
    n_docs, n_tokens = Counter(), Counter()
    for _, text, lang, source in rows:
        n_docs[source, lang] += 1
        n_tokens[source, lang] += len(reference_tokenizer.encode(text or "").ids)
    assert ledger.commit(
        "a",
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, rows)), [encoder]
        ),
    )
    assert_rows(
        ledger.totals(),
        [(*key, encoder.version, n_docs[key], n_tokens[key]) for key in n_docs],
    )


def test_commits_apply_upserts_and_deletes_idempotently(spark, ledger):
    first_batch_df = make_counts_df(
        spark,
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 12),
        (2, "web", "en", "v1", 20),
        (2, "web", "en", "v2", 21),
        (3, "books", "de", "v1", 5),
        (None, None, None, "v1", 7),
        (None, None, None, "v1", None),
    )
    # Document 2 is updated for one tokenizer version; 3 is deleted and reinserted in another language.
    second_batch_df = make_counts_df(
        spark, (2, "web", "en", "v1", 25), (3, "books", "fr", "v1", 6)
    )
    assert ledger.commit("first", first_batch_df)
    assert ledger.commit("second", second_batch_df, ids(spark, 1, 1, 3, 99))
    expected = [
        ("web", "en", "v1", 1, 25),
        ("web", "en", "v2", 1, 21),
        ("books", "fr", "v1", 1, 6),
        (None, None, "v1", 2, 7),
    ]
    assert not ledger.commit("first", first_batch_df)
    assert_rows(ledger.totals(), expected)

    ledger.compact()
    assert not ledger.commit("second", second_batch_df)
    assert ledger.commit("third", deleted=ids(spark, None, 2))
    assert_rows(ledger.totals(), [("books", "fr", "v1", 1, 6)])


def test_batch_id_range_is_pushed_down_to_scan(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    entries_df = write_scratch(ids(spark, None, *range(10)), "entries")
    filtered_df = token_counts._filter_to_id_range(entries_df, ids(spark, 3, 5))
    assert_rows(filtered_df, [(None,), (3,), (4,), (5,)])
    assert "GreaterThanOrEqual(doc_id,3),LessThanOrEqual(doc_id,5)" in get_final_plan(
        filtered_df
    )
    assert_rows(
        token_counts._filter_to_id_range(entries_df, ids(spark, None)), [(None,)]
    )


def test_truncated_commit_is_ignored_and_batch_can_be_retried(spark, ledger, tmp_path):
    batch_df = make_counts_df(spark, (1, "web", "en", "v1", 10))
    ledger.commit("only", batch_df)
    (commit_file,) = tmp_path.glob("ledger/commits/*.json")
    other_commits_dir = tmp_path / "other" / "commits"
    other_commits_dir.mkdir(parents=True)
    # Deliberately truncate the commit file to simulate a crash mid-write.
    (other_commits_dir / commit_file.name).write_text(commit_file.read_text()[:20])

    recovered_ledger = TokenLedger(spark, str(other_commits_dir.parent))
    assert_rows(recovered_ledger.totals(), [])
    assert recovered_ledger.commit("only", batch_df)
    assert_rows(recovered_ledger.totals(), [("web", "en", "v1", 1, 10)])


def test_empty_input_produces_empty_totals(spark, ledger):
    encoder = Encoder(get_tokenizer_path(TRAINING_TOKENIZER))
    assert ledger.commit(
        "nothing", count_tokens(make_documents_df(spark, []), [encoder])
    )
    assert_rows(ledger.totals(), [])
