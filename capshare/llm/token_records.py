"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory containing `shards/*.rec`, a Parquet table `index` and `manifest.json`. A
shard is a sequence of frames, with all numbers little-endian:

    uint64 payload length | uint32 checksum of the length | payload | uint32 checksum of the payload

A payload consists of an int64 id, a one-byte flag that is set if the id is non-null, a one-byte
token width (2 or 4), and the tokens. Checksums are masked CRC-32s (rotated and offset), so data
that itself contains CRCs, or only zeros, does not pass validation by accident.

Each task attempt writes its own files, and the manifest, written last, lists only those from
attempts that Spark accepted. A lost executor can leave orphaned files but cannot corrupt a dataset.
"""

import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    lit,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from capshare.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    limit_arrow_batch_size,
    slice_text_batches,
)
from capshare.llm.documents import select_keyed_texts
from capshare.llm.tokenizing import Encoder
from capshare.runtime import collect_small, create_inline_df, get_shuffle_partitions
from capshare.sources import files

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_FORMAT = "<q?B"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
CRC_MASK_DELTA = 0xA282EAD8
MAX_SHARDS = 2_000_000
INDEX_ROWS_PER_BATCH = 10_000

INDEX_SCHEMA = "doc_id long, shard string, offset long, n_bytes long, n_tokens long"
RECORDS_SCHEMA = "doc_id long, n_tokens long, ids_crc32 long, ids array<int>"

type Record = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(CHECKSUM_BYTES, "little")


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a token sequence as a framed record."""
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + token_ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frame(stream) -> Record:
    """Read the next record from a binary stream, verifying the length prefix before using it."""

    def read_verified(n_bytes: int) -> bytes:
        data = stream.read(n_bytes)
        if stream.read(CHECKSUM_BYTES) != _masked_checksum(data):
            raise CorruptRecordError("a record is damaged or cut off")
        return data

    payload = read_verified(int.from_bytes(read_verified(LENGTH_BYTES), "little"))
    doc_id, has_id, width = struct.unpack_from(HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=HEADER_BYTES
    )


def _resolve_shard_dir(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri) + "/shards")


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents to shards, rolling over at `shard_bytes`, and yield index rows."""
    fs, shard_dir = _resolve_shard_dir(uri)
    task = TaskContext.get()
    records = (
        (doc_id, np.append(token_ids.values.to_numpy(), end_id))
        for batch in slice_text_batches(batches)
        for doc_id, token_ids in zip(
            batch["id"].to_pylist(), encoder.value.encode(batch["text"])
        )
    )

    def write_records() -> Iterator[tuple]:
        for shard_number, first_record in zip(count(), records):
            shard = f"{task.partitionId():07d}-{shard_number:05d}-{task.taskAttemptId()}.rec"
            with fs.open_output_stream(
                f"{shard_dir}/{shard}", buffer_size=SLICE_BYTES
            ) as stream:
                offset = 0
                for doc_id, token_ids in chain([first_record], records):
                    n_bytes = stream.write(encode_frame(doc_id, token_ids))
                    yield doc_id, shard, offset, n_bytes, len(token_ids)
                    offset += n_bytes
                    if offset >= shard_bytes:
                        break

    for index_rows in batched(write_records(), INDEX_ROWS_PER_BATCH):
        doc_ids, *other_columns = zip(*index_rows)
        columns = [pa.array(doc_ids, pa.int64()), *map(pa.array, other_columns)]
        yield pa.record_batch(
            columns, ["doc_id", "shard", "offset", "n_bytes", "n_tokens"]
        )


def _records_to_batches(
    keyed_records: Iterator[tuple[int, Record]], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Group (key, record) pairs into Arrow batches of about 1 MB, with `key_column` first."""
    total_bytes = 0

    def assign_batch(entry: tuple[int, Record]) -> int:
        nonlocal total_bytes
        total_bytes += entry[1][1].nbytes + HEADER_BYTES
        return total_bytes // SLICE_BYTES

    for _, entries in groupby(keyed_records, assign_batch):
        keys, records = zip(*entries)
        sequences = [token_ids.astype("<i4") for _, token_ids in records]
        yield pa.record_batch(
            {
                key_column: list(keys),
                "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
                "n_tokens": [len(token_ids) for token_ids in sequences],
                "ids_crc32": [zlib.crc32(token_ids) for token_ids in sequences],
                "ids": to_list_array(sequences),
            }
        )


def _scan_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[int, Record]]:
    fs, shard_dir = _resolve_shard_dir(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = shard["first_token"]
        with fs.open_input_stream(
            f"{shard_dir}/{shard['name']}", None, SLICE_BYTES
        ) as stream:
            for _ in range(shard["n_records"]):
                record = read_frame(stream)
                yield token_offset, record
                token_offset += len(record[1])


def _fetch_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[int, Record]]:
    fs, shard_dir = _resolve_shard_dir(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_entries in groupby(entries, itemgetter("shard")):
        with fs.open_input_file(f"{shard_dir}/{shard}") as file:
            for entry in shard_entries:
                frame = file.read_at(entry["n_bytes"], entry["offset"])
                yield entry["draw"], read_frame(pa.BufferReader(frame))


@dataclass(frozen=True)
class TokenRecordDataset:
    """A token record dataset in a directory that executors access through PyArrow filesystems.

    Both `scan` and `shuffled` verify every checksum and return `doc_id`, `n_tokens`, `ids` and
    `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        end_id: int = 0,
        shard_bytes: int = 256 << 20,
    ) -> None:
        """Write one record per row in ascending `doc_id` order, each terminated by `end_id`.

        A null or empty text produces only `end_id`. Null ids sort last, and ties are broken by
        text hash. Raises `FileExistsError` if the directory already exists.
        """
        if files.exists(self.spark, self.folder):
            raise FileExistsError(
                f"{self.folder} exists; records are never overwritten"
            )
        files.make_dirs(self.spark, f"{self.folder}/shards")
        # Include the input partition id so the range partitioner can split up identical rows.
        sort_keys = [asc_nulls_last("id"), "text_hash", "task"]
        texts = select_keyed_texts(docs).select(
            "doc_key.*", "text", spark_partition_id().alias("task")
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_partition = partial(
            _write_shards,
            uri=files.qualify_path(self.spark, self.folder),
            encoder=self.spark.sparkContext.broadcast(encoder),
            end_id=end_id,
            shard_bytes=shard_bytes,
        )
        index = sorted_texts.select("id", "text").mapInArrow(
            write_partition, INDEX_SCHEMA
        )
        with limit_arrow_batch_size(self.spark):
            index.write.parquet(f"{self.folder}/index")

        shard_stats = self.index().groupBy("shard").agg(F.count("*"), F.sum("n_tokens"))
        shards, n_tokens = [], 0
        for name, n_records, shard_tokens in sorted(
            collect_small(shard_stats, MAX_SHARDS)
        ):
            shards.append(
                {"name": name, "n_records": n_records, "first_token": n_tokens}
            )
            n_tokens += shard_tokens
        metadata = {
            "tokenizer_version": encoder.version,
            "end_id": end_id,
            "n_tokens": n_tokens,
        }
        files.write_json(
            self.spark, f"{self.folder}/manifest.json", {**metadata, "shards": shards}
        )

    def manifest(self) -> dict:
        """Read the manifest, which holds the tokenizer version, token count and ordered shards."""
        manifest = files.read_json(self.spark, f"{self.folder}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"{self.folder} holds no finished dataset")
        return manifest

    def index(self) -> DataFrame:
        """Return each record's `doc_id`, `shard`, byte `offset`, `n_bytes` and `n_tokens`."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def scan(self) -> DataFrame:
        """Read all records shard by shard, with each record's global token offset as `start`."""
        shards = [tuple(shard.values()) for shard in self.manifest()["shards"]]
        shards_df = create_inline_df(
            self.spark, shards, "name string, n_records long, first_token long"
        )
        uri = files.qualify_path(self.spark, self.folder)
        return shards_df.repartition(
            min(len(shards), get_shuffle_partitions(self.spark)) or 1
        ).mapInArrow(
            lambda batches: _records_to_batches(_scan_shards(batches, uri), "start"),
            f"start long, {RECORDS_SCHEMA}",
        )

    def shuffled(self, seed: int) -> DataFrame:
        """Read all records ordered by a seeded hash, `draw`. Only the index is shuffled by Spark."""
        self.manifest()
        shard_prefix = substring_index("shard", "-", 2)
        keyed_index = self.index().withColumn(
            "draw", xxhash64(lit(seed), shard_prefix, "offset")
        )
        uri = files.qualify_path(self.spark, self.folder)
        return keyed_index.orderBy("draw").mapInArrow(
            lambda batches: _records_to_batches(_fetch_records(batches, uri), "draw"),
            f"draw long, {RECORDS_SCHEMA}",
        )
