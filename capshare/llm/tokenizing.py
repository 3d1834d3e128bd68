"""Encode texts with a `tokenizers` tokenizer file, caching the token ids of each distinct word.

A BPE tokenizer never merges across pre-tokenizer boundaries, so texts can be split into pieces at
those boundaries and previously seen pieces served from a cache. The resulting ids are identical to
those the library produces for the whole text.
"""

import hashlib
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from capshare.llm.arrays import to_list_array, lengths_to_offsets

REMEMBERED_BYTES = 24 << 20
PIECES_PER_CALL = 256


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


SPACE = _build_byte_mask(b" \t\n\v\f\r")
# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
MAY_BE_SPACE = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
LETTER = _build_byte_mask(bytes(code for code in range(128) if chr(code).isalpha()))
PUNCTUATION = _build_byte_mask(b'.,;:!?")#$%&*')


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _find_piece_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a piece in the concatenated texts.

    A piece starts at the beginning of a text, at the last whitespace before a word, at the word
    itself if that whitespace is not a space character, and at punctuation that follows a letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    prev_bytes, next_bytes = data[:-1], data[1:]
    precedes_word = SPACE[prev_bytes] & ~MAY_BE_SPACE[next_bytes] & ~is_start[1:-1]
    is_start[:-2] |= precedes_word
    is_start[1:-1] |= (
        precedes_word & (prev_bytes != ord(" "))
        | LETTER[prev_bytes] & PUNCTUATION[next_bytes]
    )
    return is_start


class Encoder:
    """A broadcastable tokenizer. Each Python worker caches the pieces it has encoded.

    The file is read at construction, so executors do not need a copy. `by_piece` declares that the
    tokenizer always splits on whitespace and between letters and punctuation, regardless of
    context. This is detected automatically for byte-level BPE; other tokenizers receive whole texts
    unless it is set. Special token strings in a text are encoded as those tokens. Padding and
    truncation are disabled.
    """

    def __init__(self, path: str, by_piece: bool | None = None):
        self._definition = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(self._definition.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:12]}"
        config = json.loads(self._definition)
        byte_level_config = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        if by_piece is None:
            pre_tokenizer = config["pre_tokenizer"] or {}
            by_piece = (
                not config["normalizer"]
                and byte_level_config.items() <= pre_tokenizer.items()
            )
        self._by_piece = by_piece
        self._special = [token["content"] for token in config["added_tokens"]]
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, which rarely recurs since common pieces appear early."""
        n_retained = len(self._known_pieces) // 2
        self._known_pieces, self._known_ids = (
            self._known_pieces[:n_retained],
            self._known_ids[:n_retained],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must be non-empty and contain no nulls."""
        if not self._by_piece:
            encodings = (
                self._tokenizer.encode(t, add_special_tokens=False)
                for t in texts.to_pylist()
            )
            return to_list_array(
                [np.array(encoding.ids, np.int32) for encoding in encodings]
            )
        pieces, first_piece_indices = self._cut(texts)
        pieces = pieces.dictionary_encode()
        token_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(first_piece_indices), token_ids.values
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces and return them with the index of each text's first piece.

        Texts that contain special tokens are not split.
        """
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        is_start = _find_piece_boundaries(np.frombuffer(data, np.uint8), text_offsets)
        for token in self._special:
            if token.encode() in data:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_start[text_offsets[row] + 1 : text_offsets[row + 1]] = False
        piece_offsets = np.flatnonzero(is_start)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, *map(pa.py_buffer, (piece_offsets, data))
        )
        return pieces, np.searchsorted(piece_offsets, text_offsets)

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct piece, encoding and caching any cache misses."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget_later_half()
        matches = pc.index_in(self._known_pieces, value_set=distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        batch_starts = range(0, len(new_pieces), PIECES_PER_CALL)
        encoded = [
            self._encode_pieces(new_pieces.slice(start, PIECES_PER_CALL))
            for start in batch_starts
        ]
        self._known_pieces, self._known_ids = (
            pa.concat_arrays([self._known_pieces, new_pieces]),
            pa.concat_arrays([self._known_ids, *encoded]),
        )
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.array(encoding.ids, np.int32)
        )
