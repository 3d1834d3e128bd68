"""Training data sampling and logistic regression shared by the text classifiers."""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from capshare.runtime import materialize

EXAMPLES_PER_TASK = 5_000


def sample_labelled_examples(
    keyed_docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the rows of `keyed_docs` for up to `max_examples` ids in `labels`, with `label`.

    Ids are sampled by hash. Null ids and labels other than 0 and 1 are ignored. Texts are
    deduplicated per label so that duplicates cannot dominate the training set.
    """
    valid_labels = labels.select(
        labels["doc_id"].cast("long"), labels["label"].cast("double")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = keyed_docs.join(
        broadcast(sampled_labels), keyed_docs["doc_key.id"] == sampled_labels["doc_id"]
    )
    deduplicated = examples.select("*", "doc_key.text_hash").dropDuplicates(
        ["text_hash", "label"]
    )
    return deduplicated.select(*keyed_docs.columns, "label")


def count_by_class(examples: DataFrame) -> tuple[int, int]:
    """Return the number of examples with label 0 and with label 1."""
    return tuple(
        examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    class_counts: tuple[int, int],
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression of `label` on `features`.

    Returns the weights and intercept. If there are no features or either class has no examples,
    training is skipped: the weights are 0 and the intercept is the log-odds of the smoothed
    positive rate, which is 0.5 when there are no examples.
    """
    if not (n_features and all(class_counts)):
        return np.zeros(n_features), math.log(
            (class_counts[1] + 1) / (class_counts[0] + 1)
        )
    estimator = LogisticRegression(regParam=l2_penalty, standardization=False, tol=1e-4)
    # The estimator plans its input several times; materialize it to avoid recomputing and reshuffling.
    model = estimator.fit(
        materialize(examples).coalesce(math.ceil(sum(class_counts) / EXAMPLES_PER_TASK))
    )
    return model.coefficients.toArray(), model.intercept
