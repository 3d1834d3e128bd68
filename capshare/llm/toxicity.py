"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Following Wang and Manning (2012), each n-gram feature is multiplied by the log ratio of its
frequency in toxic and non-toxic texts. Logistic regression then needs only small weights for the
informative n-grams, so regularisation suppresses the rest. Features are log-scaled frequencies
rather than binary indicators, since a long non-toxic text contains almost any n-gram once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from capshare.llm.arrays import count_slots, sorted_distinct, slice_text_batches
from capshare.llm.documents import select_keyed_texts
from capshare.llm.logistic import count_by_class, fit_logistic, sample_labelled_examples
from capshare.sources.outputs import write_scratch

ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 20
N_BUCKETS = 1 << BUCKET_BITS
ODD_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_AT_ONCE = 1 << 20
TYPICAL_CHARS = 1_000
MIN_CHI_SQUARE = 20.0
# Type tag for a sparse vector in Spark's serialised VectorUDT format.
SPARSE = 0


def _hash_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the lower-cased text, in chunks of bounded size."""
    text = f" {text.lower()} "
    for start in range(0, len(text), CHARS_AT_ONCE):
        chunk = text[start : start + CHARS_AT_ONCE + max(ORDERS) - 1]
        chars = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
        )
        hashes, buckets = chars * ODD_MULTIPLIER, []
        for order in range(2, max(ORDERS) + 1):
            hashes = (hashes[:-1] ^ chars[order - 1 :]) * ODD_MULTIPLIER
            if order in ORDERS:
                buckets.append(hashes[:CHARS_AT_ONCE])
        yield np.concatenate(buckets) >> (32 - BUCKET_BITS)


def _compute_bucket_frequencies(
    text: str, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's buckets that are set in `bucket_mask`, and their log-scaled frequencies."""
    hits = np.concatenate(
        [chunk[bucket_mask.take(chunk)] for chunk in _hash_ngram_buckets(text)]
    )
    buckets, counts = np.unique(hits, return_counts=True)
    return buckets, np.log1p(counts * TYPICAL_CHARS / (len(text) + TYPICAL_CHARS))


def _get_class_slots(rows: pa.RecordBatch) -> np.ndarray:
    """Return each text's distinct buckets, offset by `N_BUCKETS` for toxic texts."""
    return np.concatenate(
        [
            sorted_distinct(np.concatenate(list(_hash_ngram_buckets(text))))
            + int(label) * N_BUCKETS
            for text, label in zip(rows["text"].to_pylist(), rows["label"].to_pylist())
        ]
    )


def _select_informative_buckets(
    counts: np.ndarray, class_sizes: tuple[int, int], max_features: int
) -> np.ndarray:
    """Select the top buckets by chi-square score against the label, sorted by bucket index."""
    (clean, toxic), (n_clean, n_toxic) = counts.astype(float), class_sizes
    denominator = (
        (clean + toxic) * (n_clean + n_toxic - clean - toxic) * n_clean * n_toxic
    )
    chi_square = (
        sum(class_sizes)
        * (toxic * n_clean - clean * n_toxic) ** 2
        / np.maximum(denominator, 1)
    )
    top_buckets = np.argsort(-chi_square, kind="stable")[:max_features]
    return np.sort(top_buckets[chi_square[top_buckets] >= MIN_CHI_SQUARE])


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket n-gram weights, premultiplied by their log-count ratios, and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_key`, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each row.

        The score depends only on the full text. An empty text is scored from the intercept alone.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def compute_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights = broadcast_weights.value
            nonzero_mask = broadcast_weights.value != 0
            for batch in slice_text_batches(batches):
                features = (
                    _compute_bucket_frequencies(text, nonzero_mask)
                    for text in batch["text"].to_pylist()
                )
                batch_margins = [
                    float(weights[buckets] @ values) for buckets, values in features
                ]
                yield pa.record_batch(
                    {"doc_key": batch["doc_key"], "margin": batch_margins}
                )

        texts = select_keyed_texts(docs)
        margins = texts.mapInArrow(
            compute_margins, f"{texts.drop('text').schema.toDDL()}, margin double"
        )
        score = 1 / (1 + exp(-col("margin") - self.intercept))
        return margins.select(
            "doc_key",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 8_192,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Train a classifier from `labels`, which map `doc_id` to `label` (1 if toxic, otherwise 0).

    Training uses the full texts of at most `max_examples` labelled ids, and the top `max_features`
    n-grams by chi-square score. If either class has no examples, the model gives every text the
    same score.
    """
    examples = sample_labelled_examples(
        select_keyed_texts(docs), labels, max_examples
    ).select("text", "label")
    examples = write_scratch(examples, "toxicity-examples")
    class_sizes = count_by_class(examples)
    counts = count_slots(examples, _get_class_slots, 2 * N_BUCKETS).reshape(
        2, N_BUCKETS
    )
    selected_buckets = _select_informative_buckets(counts, class_sizes, max_features)
    clean_rates, toxic_rates = (counts[:, selected_buckets] + 1) / (
        np.array(class_sizes)[:, None] + 2
    )
    log_ratios = np.log(toxic_rates / clean_rates)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_mask = np.bincount(selected_buckets, minlength=N_BUCKETS) > 0
        for batch in slice_text_batches(batches):
            sparse_vectors = []
            for text in batch["text"].to_pylist():
                buckets, values = _compute_bucket_frequencies(text, bucket_mask)
                indices = np.searchsorted(selected_buckets, buckets).astype(np.int32)
                sparse_vectors.append(
                    (
                        SPARSE,
                        len(selected_buckets),
                        indices,
                        values * log_ratios[indices],
                    )
                )
            vectors = pa.array(sparse_vectors, to_arrow_type(VectorUDT()))
            yield pa.record_batch({"features": vectors, "label": batch["label"]})

    schema = StructType().add("features", VectorUDT()).add("label", "double")
    train_df = examples.mapInArrow(vectorise, schema)
    coefficients, intercept = fit_logistic(
        train_df, len(selected_buckets), class_sizes, penalty
    )
    weights = np.zeros(N_BUCKETS, np.float32)
    weights[selected_buckets] = coefficients * log_ratios
    return ToxicityModel(weights, intercept)
