import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from capshare.llm.queries import TRAINING_TOKENIZER
from capshare.llm.token_records import (
    CorruptRecordError,
    TokenRecordDataset,
    read_frame,
    encode_frame,
)
from capshare.llm.tokenizing import Encoder, get_tokenizer_path
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

ROWS = [
    (-5, None),
    (0, ""),
    *[(i, generate_text(i, i)) for i in range(1, 60)],
    *[(70, "Twice the same.")] * 2,
    (2**62, generate_text(0, 60_000)),
    (None, "No id, 語 <|endoftext|>"),
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="module")
def records(spark, encoder, tmp_path_factory):
    dataset = TokenRecordDataset(
        spark, str(tmp_path_factory.mktemp("records") / "a folder")
    )
    dataset.write(
        with_conflicting_columns(make_documents_df(spark, ROWS[::-1])),
        encoder,
        shard_bytes=2_000,
    )
    return dataset


def test_scan_matches_reference_tokenizer_in_document_order(records):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
    expected = []
    token_offset = 0
    for doc_id, text in ROWS:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (token_offset, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        token_offset += len(ids)
    assert_rows(records.scan(), expected)
    assert (
        records.manifest()["n_tokens"] == token_offset
        and len(records.manifest()["shards"]) > 3
    )


def test_index_supports_random_access_without_spark(records):
    for entry in records.index().collect():
        with open(f"{records.folder}/shards/{entry.shard}", "rb") as shard:
            shard.seek(entry.offset)
            doc_id, ids = read_frame(shard)
            assert (doc_id, len(ids)) == (entry.doc_id, entry.n_tokens)
            assert shard.tell() == entry.offset + entry.n_bytes


def test_shuffled_read_is_deterministic_permutation(records):
    rows, same_seed_rows, other_seed_rows = (
        records.shuffled(seed).drop("draw").collect() for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert_rows(records.scan().drop("start"), rows)


def test_rejects_overwrite_and_read_of_incomplete_dataset(
    spark, records, encoder, tmp_path
):
    with pytest.raises(FileExistsError):
        records.write(make_documents_df(spark, []), encoder)
    with pytest.raises(FileNotFoundError):
        TokenRecordDataset(spark, str(tmp_path)).scan()


def test_empty_input_produces_empty_dataset(spark, encoder, tmp_path):
    empty_dataset = TokenRecordDataset(spark, str(tmp_path / "records"))
    empty_dataset.write(make_documents_df(spark, []), encoder)
    # Simulate an orphaned shard left by a failed task attempt.
    (tmp_path / "records" / "shards" / "0000000-00000-7.rec").write_bytes(
        b"half a frame"
    )
    assert_rows(empty_dataset.scan(), [])
    assert_rows(empty_dataset.shuffled(0), [])


@pytest.mark.parametrize("ids", [[], [0, 65_535], [65_536, 3]])
def test_detects_bit_flips_and_truncation_at_every_offset(ids):
    frame = encode_frame(7, np.array(ids, np.int32))
    assert read_frame(io.BytesIO(frame))[1].tolist() == ids
    # Deliberately corrupted copies of the frame.
    flipped_frames = [
        frame[:i] + bytes([byte ^ 64]) + frame[i + 1 :] for i, byte in enumerate(frame)
    ]
    for corrupt_frame in [
        *flipped_frames,
        *[frame[:i] for i in range(len(frame))],
        bytes(len(frame)),
    ]:
        with pytest.raises(CorruptRecordError):
            read_frame(io.BytesIO(corrupt_frame))
