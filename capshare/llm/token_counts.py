"""Incrementally maintain token totals by source, language and tokenizer version.

A ledger is a directory of immutable Parquet tables and numbered commit files. Each batch is stored
as signed deltas: -1 for each count it retracts and +1 for each count it adds. Totals are sums, so
they can be updated from the previous totals and the batch's deltas without rereading other text.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, zeroifnull

from capshare.llm.arrays import limit_arrow_batch_size, slice_text_batches
from capshare.llm.documents import select_keyed_texts, with_doc_id
from capshare.llm.tokenizing import Encoder
from capshare.runtime import create_inline_df
from capshare.sources import files
from capshare.sources.outputs import write_parquet

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
COUNT_COLUMNS = ("doc_id", *GROUP_COLUMNS, "n_tokens")
COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
)
ENTRIES_SCHEMA = f"{COUNTS_SCHEMA}, sign long"
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer_version` and `n_tokens` per row and encoder.

    A null or empty text has 0 tokens. Duplicate rows are counted separately.
    """
    broadcast_encoders = docs.sparkSession.sparkContext.broadcast(list(encoders))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for encoder in broadcast_encoders.value:
                n_tokens = (
                    encoder.encode(batch["text"]).value_lengths().cast(pa.int64())
                )
                yield (
                    batch.drop_columns("text")
                    .append_column(
                        "tokenizer_version", pa.repeat(encoder.version, len(batch))
                    )
                    .append_column("n_tokens", n_tokens)
                )

    group_cols = [docs[name].cast("string").alias(name) for name in ("source", "lang")]
    return with_doc_id(select_keyed_texts(docs, *group_cols)).mapInArrow(
        count_partition, COUNTS_SCHEMA
    )


def _net_entries(entries: DataFrame) -> DataFrame:
    """Sum the signs of identical entries and drop those that net to zero."""
    return (
        entries.groupBy(*COUNT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _null_safe_join(
    entries: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_keys = lookup.select(struct(*keys).alias("wanted")).distinct()
    return entries.join(lookup_keys, struct(*keys) == col("wanted"), how)


def _filter_to_id_range(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep entries whose id is null or within the range of `ids`, enabling Parquet data skipping."""
    min_id, max_id = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    return entries.filter(col("doc_id").between(min_id, max_id) | isnull("doc_id"))


@dataclass(frozen=True)
class TokenLedger:
    """A token count ledger in a directory shared by all executors. Supports one writer at a time.

    The commit file is written last, so a partially written batch is never visible and can be
    retried. A null source or language forms its own group.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty group as of the latest commit."""
        return self._read(self._head()["totals"], TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return False if `batch_id` was already committed, else True.

        `counts`, as returned by `count_tokens`, are upserted by id and tokenizer version. Rows that
        share an id, including null, are counted separately and replaced together. `deleted` lists
        the `doc_id` values to retract for all tokenizer versions; unknown ids are ignored. An id in
        both inputs is deleted and then reinserted.
        """
        if self._latest(f"*-{self._tag(batch_id)}"):
            return False
        head = self._head()
        write_id = uuid.uuid4().hex
        empty_df = self._read([], COUNTS_SCHEMA)
        counts, deleted = (empty_df if df is None else df for df in (counts, deleted))
        with limit_arrow_batch_size(self.spark):
            counts = self._store(
                counts.select(*COUNT_COLUMNS), write_id, "counts", COUNTS_SCHEMA
            )
        deleted = deleted.select(col("doc_id").cast("long"))

        affected_ids = counts.select("doc_id").union(deleted)
        existing = _filter_to_id_range(
            self._read(head["entries"], ENTRIES_SCHEMA), affected_ids
        )
        superseded = _null_safe_join(
            existing, counts, ["doc_id", "tokenizer_version"], "left_semi"
        )
        retracted = _null_safe_join(
            existing, deleted, ["doc_id"], "left_semi"
        ).unionByName(_null_safe_join(superseded, deleted, ["doc_id"], "left_anti"))
        signed_entries = retracted.withColumn("sign", -col("sign")).unionByName(
            counts.withColumn("sign", lit(1))
        )
        delta = self._store(
            _net_entries(signed_entries), write_id, "entries", ENTRIES_SCHEMA
        )

        totals = (
            delta.selectExpr(
                *GROUP_COLUMNS, "sign AS n_docs", "sign * n_tokens AS n_tokens"
            )
            .unionByName(self._read(head["totals"], TOTALS_SCHEMA))
            .groupBy(*GROUP_COLUMNS)
            .agg(
                F.sum("n_docs").alias("n_docs"),
                zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
            )
        )
        self._store(totals.filter("n_docs != 0"), write_id, "totals", TOTALS_SCHEMA)
        self._publish(
            head,
            batch_id,
            [*head["entries"], f"{write_id}/entries"],
            [f"{write_id}/totals"],
        )
        return True

    def compact(self) -> None:
        """Merge all entries into one table, dropping retracted counts so later commits read less."""
        head, write_id = self._head(), uuid.uuid4().hex
        self._store(
            _net_entries(self._read(head["entries"], ENTRIES_SCHEMA)),
            write_id,
            "entries",
            ENTRIES_SCHEMA,
        )
        self._publish(
            head, f"compaction {write_id}", [f"{write_id}/entries"], head["totals"]
        )

    @staticmethod
    def _tag(batch_id: str) -> str:
        return hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]

    def _latest(self, pattern: str) -> dict | None:
        """Return the latest commit matching the glob pattern, skipping partially written files."""
        commits_dir = f"{self.folder}/commits"
        names = sorted(
            files.glob_basenames(self.spark, f"{commits_dir}/{pattern}.json"),
            reverse=True,
        )
        commits = (
            files.read_json(self.spark, f"{commits_dir}/{name}") for name in names
        )
        return next(filter(None, commits), None)

    def _head(self) -> dict:
        return self._latest("*") or {"number": 0, "entries": [], "totals": []}

    def _publish(
        self, head: dict, batch_id: str, entry_paths: list[str], totals_paths: list[str]
    ) -> None:
        commit_number = head["number"] + 1
        if self._head()["number"] != head["number"]:
            raise RuntimeError(
                f"another writer committed to {self.folder}; send the batch again"
            )
        commit = {
            "number": commit_number,
            "batch_id": batch_id,
            "entries": entry_paths,
            "totals": totals_paths,
        }
        name = f"{commit_number:012d}-{self._tag(batch_id)}.json"
        files.write_json(self.spark, f"{self.folder}/commits/{name}", commit)

    def _read(self, tables: Sequence[str], schema: str) -> DataFrame:
        if not tables:
            return create_inline_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/data/{t}" for t in tables]
        )

    def _store(
        self, df: DataFrame, write_id: str, table_name: str, schema: str
    ) -> DataFrame:
        typed_df = df.to(self._read([], schema).schema)
        return write_parquet(typed_df, f"{self.folder}/data/{write_id}/{table_name}")
