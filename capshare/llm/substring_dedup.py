"""Remove passages that occur earlier in the corpus, using content-defined chunking.

A text is split wherever a gear rolling hash of the last 16 bytes is a local maximum. Boundaries
depend only on nearby bytes, so a passage produces the same chunks regardless of its position, and
an insertion affects only adjacent chunks. Chunks are deduplicated by a 128-bit digest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnull,
    length,
    octet_length,
    rank,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from capshare.llm.arrays import slice_text_batches
from capshare.llm.documents import select_keyed_texts, with_materialized_column
from capshare.operators.joins import SAMPLED_SHARE
from capshare.runtime import get_shuffle_partitions

GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
MAX_CHUNK_RADII = 12
CHUNKS = "id long, text_hash long, start int, end int, high long, low long"
DIGEST = ["high", "low"]


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit `hash = (hash << 1) + GEAR[byte]` at each byte by recursive doubling."""
    hashes = GEAR.take(data)
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes


def _sliding_window_max(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.maximum(values[:-step], values[step:])
        span = span + step
    return values


def find_chunk_boundaries(text: bytes, radius: int) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries in UTF-8 text, including 0 and its length.

    A boundary has the highest score within `radius` bytes. Positions after whitespace score higher
    than all others, so words stay intact where possible, and a character is never split. A segment
    with no local maximum, such as highly repetitive text, is split at a fixed length.
    """
    data = np.frombuffer(text, np.uint8)
    is_char_start = (data & 0xC0) != 0x80
    scores = compute_gear_hashes(data[:-1]) + (
        (data[:-1] <= ord(" ")).astype(np.uint32) << 16
    )
    scores *= is_char_start[1:]
    padding = np.zeros(radius, np.uint32)
    window_max = _sliding_window_max(np.concatenate([padding, scores, padding]), radius)
    peaks = np.flatnonzero(
        (scores > window_max[: len(scores)]) & (scores >= window_max[radius + 1 :])
    )
    boundaries = np.concatenate([[0], peaks + 1, [len(data)]])

    max_chunk_bytes = MAX_CHUNK_RADII * radius
    oversized = np.flatnonzero(boundaries[1:] - boundaries[:-1] > max_chunk_bytes)
    if not len(oversized):
        return boundaries
    forced_splits = np.concatenate(
        [
            np.arange(boundaries[i], boundaries[i + 1], max_chunk_bytes)
            for i in oversized
        ]
    )
    while not is_char_start[forced_splits].all():
        forced_splits -= ~is_char_start[forced_splits]
    return np.union1d(boundaries, forced_splits)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's position and digest. Duplicate rows within a slice are chunked once."""
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        keys = zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist())
        distinct_rows = list({key: row for row, key in enumerate(keys)}.values())
        boundaries = [
            find_chunk_boundaries(texts[row], radius).astype(np.int32)
            for row in distinct_rows
        ]
        digests = b"".join(
            xxh3_128_digest(texts[row][start:end])
            for row, offsets in zip(distinct_rows, boundaries)
            for start, end in pairwise(offsets.tolist())
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        row_indices = np.repeat(
            distinct_rows, [len(offsets) - 1 for offsets in boundaries]
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "start": np.concatenate([offsets[:-1] for offsets in boundaries]),
                "end": np.concatenate([offsets[1:] for offsets in boundaries]),
                "high": high,
                "low": low,
            }
        )


def _build_salted_chunks(texts: DataFrame, radius: int) -> DataFrame:
    """Return all chunks, with a salt (`lane`) on known duplicates to spread them across tasks.

    A sample identifies the hot digests, two per shuffle partition, and the earliest sampled
    position of each (`witness`). Chunks after that position must be duplicates, so only the few up
    to it need to share a partition, regardless of corpus size. Any other digest fills at most about
    half a partition. Sampling affects only partitioning, never which chunks count as duplicates.
    """
    chunk_fn = partial(_chunk_batches, radius=radius)
    position = struct(isnull("id").alias("unnamed"), "id", "text_hash", "start")
    hot_digests = (
        texts.sample(SAMPLED_SHARE, seed=0)
        .mapInArrow(chunk_fn, CHUNKS)
        .groupBy(DIGEST)
        .agg(count("*").alias("sightings"), F.min(position).alias("witness"))
        .orderBy(desc("sightings"), *DIGEST)
        .limit(2 * get_shuffle_partitions(texts.sparkSession))
    )
    chunks = texts.mapInArrow(chunk_fn, CHUNKS)
    salt = when(position > col("witness"), F.hash(position)).alias("lane")
    return chunks.join(broadcast(hot_digests), DIGEST, "left").select(
        *chunks.columns, salt
    )


def find_duplicate_spans(
    docs: DataFrame, radius: int = 20, min_bytes: int = 100
) -> DataFrame:
    """Return `doc_key` and `spans` for documents that repeat earlier text, including their own.

    A span holds the `start` and `end` UTF-8 byte offsets of a run of chunks that all occur earlier,
    either in a document with a smaller id (nulls last) or in the same text. Runs shorter than
    `min_bytes` are treated as common phrases and ignored. Chunks are about `2 * radius` bytes long,
    and a passage is detected from its first complete chunk to its last. Rows with the same id and
    text are treated as one document.
    """
    chunks = _build_salted_chunks(
        select_keyed_texts(docs).select("doc_key.*", "text"), radius
    )
    digest_window = Window.partitionBy(*DIGEST, "lane")
    occurrence_rank = rank().over(
        digest_window.orderBy(asc_nulls_last("id"), "text_hash", "start")
    )
    duplicates = (
        chunks.withColumn("place", occurrence_rank)
        .filter("lane IS NOT NULL OR place > 1")
        .groupBy(struct("id", "text_hash").alias("doc_key"))
        .agg(collect_set("start").alias("starts"), collect_set("end").alias("ends"))
    )
    runs = arrays_zip(
        sort_array(array_except("starts", "ends")).alias("start"),
        sort_array(array_except("ends", "starts")).alias("end"),
    )
    spans = F.filter(runs, lambda run: run.end - run.start >= min_bytes)
    return (
        with_materialized_column(duplicates, "spans", spans)
        .filter(size("spans") > 0)
        .select("doc_key", "spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(parts, "")


def remove_duplicate_spans(
    docs: DataFrame, radius: int = 20, min_bytes: int = 100
) -> DataFrame:
    """Return each row's `doc_key`, its duplicate `spans`, and its `text` with those spans removed.

    Spans come from `find_duplicate_spans`. `n_bytes` is the original length and `removed_bytes` the
    length removed. A null text becomes empty, as does a later copy of an entire document.
    """
    docs_with_spans = select_keyed_texts(docs).join(
        find_duplicate_spans(docs, radius, min_bytes), "doc_key", "left"
    )
    spans = coalesce("spans", array().cast(docs_with_spans.schema["spans"].dataType))
    # Bind the bytes to a lambda variable; a column reference would be copied for every span.
    wrapped_bytes = array(col("text").cast("binary"))
    cleaned = transform(wrapped_bytes, lambda data: _remove_spans(data, spans))[0]
    return with_materialized_column(docs_with_spans, "cleaned", cleaned).select(
        "doc_key",
        octet_length("text").cast("long").alias("n_bytes"),
        (octet_length("text") - octet_length("cleaned"))
        .cast("long")
        .alias("removed_bytes"),
        spans.alias("spans"),
        col("cleaned").alias("text"),
    )
