import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from capshare.llm import tokenizing
from capshare.llm.queries import CASELESS_TOKENIZER, TRAINING_TOKENIZER
from capshare.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u2003\u3000'.,!$<|a7éΣ語\u0301😀",
    *("  ", "'s", "'ll", "word", "The", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.mark.parametrize(
    ("name", "by_piece"),
    [
        (TRAINING_TOKENIZER, None),
        (CASELESS_TOKENIZER, True),
        (CASELESS_TOKENIZER, None),
    ],
)
def test_token_ids_match_reference_tokenizer_on_full_texts(name, by_piece):
    path = get_tokenizer_path(name)
    encoder = Encoder(path, by_piece)
    reference_tokenizer = Tokenizer.from_file(path)

    @settings(database=None, deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoder.encode(pa.array(["unread", *texts])[1:]).to_pylist() == expected

    assert_matches_reference()


def test_cache_eviction_bounds_size_without_changing_token_ids(monkeypatch):
    encoder = Encoder(get_tokenizer_path(TRAINING_TOKENIZER))
    texts = pa.array([generate_text(1, 900), ""])
    expected = encoder.encode(texts).to_pylist()
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 100)
    for seed in range(2, 12):
        encoder.encode(pa.array([generate_text(seed, 900)]))
        assert encoder.encode(texts).to_pylist() == expected
        assert len(encoder._known_pieces) < 2 * 900
