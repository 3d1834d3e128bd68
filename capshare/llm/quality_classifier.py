"""Score document quality from text, host and path using hierarchical empirical Bayes.

A classifier scores each text. The scores are modelled as the sum of a global mean, a host effect,
a path effect nested within the host, and noise. The three variances are estimated from grouped
sums and control how far a host is shrunk towards the global mean and a path towards its host, so
a site with few documents stays close to its prior. The path's leave-one-out posterior then
replaces the global mean as the prior odds for the document's score.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    regexp_extract,
    xxhash64,
)

from capshare.llm.documents import select_keyed_texts, anti_join_docs
from capshare.llm.logistic import count_by_class, fit_logistic, sample_labelled_examples
from capshare.llm.measurements import compute_text_metrics
from capshare.llm.url_filters import extract_host, extract_path
from capshare.operators.joins import join_lookup
from capshare.sources.outputs import write_scratch

# Input features for the text classifier, each clipped to [0, 1].
RATIO_FEATURES = (
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_symbols / greatest(n_words, 1)",
    "n_capitals / greatest(n_letters, 1)",
    "n_digits / greatest(word_chars, 1)",
    "(word_chars - n_letters - n_digits) / greatest(word_chars, 1)",
    "word_chars / greatest(n_words, 1) / 20",
    "ln(1 + n_words) / 12",
)
FEATURE_EXPONENTS = (0.5, 1, 4)
L2_PENALTY = 1e-4
EPSILON = 1e-6


def extract_site_levels(url: Column) -> tuple[Column, Column]:
    """Extract the two hierarchy levels from a URL: its host and its top-level path directory."""
    return extract_host(url), regexp_extract(extract_path(url), "^/[^/]*/", 0)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(EPSILON)), lit(1 - EPSILON))
    return log(clipped / (1 - clipped))


def _fit_text_scorer(
    metrics: DataFrame, labels: DataFrame, max_examples: int
) -> Column:
    """Fit the text classifier and return its probability as an expression over the metrics."""
    features = [
        expr(f"pow(least({ratio}, 1), {exponent})")
        for ratio in RATIO_FEATURES
        for exponent in FEATURE_EXPONENTS
    ]
    examples = write_scratch(
        sample_labelled_examples(metrics, labels, max_examples), "quality-examples"
    )
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"), "label"
    )
    weights, intercept = fit_logistic(
        training_df, len(features), count_by_class(examples), L2_PENALTY
    )
    return _sigmoid(
        sum((w * x for w, x in zip(weights.tolist(), features)), lit(intercept))
    )


@dataclass(frozen=True)
class Prior:
    """The global mean score and the between-host, between-path and within-path variances."""

    mean: float
    host_variance: float
    path_variance: float
    noise_variance: float

    @classmethod
    def estimate(cls, path_stats: DataFrame) -> "Prior":
        """Estimate the prior from per-path sums by the method of moments (nested ANOVA).

        A variance component is 0 if its estimate is negative or it is not identifiable.
        """
        host_stats = path_stats.groupBy("host_key").agg(
            *[F.sum(name).alias(name) for name in ("n", "total", "squares")],
            count("*").alias("n_paths"),
            expr("sum(total * total / n) AS by_path"),
            expr("sum(pow(n, 2)) AS n_squared"),
        )
        sums = host_stats.selectExpr(
            "count(*) AS n_hosts",
            *[f"sum({name}) AS {name}" for name in host_stats.columns[1:]],
            "sum(total * total / n) AS by_host",
            "sum(n_squared / n) AS path_size",
            "sum(pow(n, 2)) AS host_squared",
        ).first()
        if not sums.n:
            return cls(0.5, 0.0, 0.0, 1.0)

        def estimate_variance(excess_ss: float, dof: float) -> float:
            return max(excess_ss / dof, 0.0) if dof >= 0.5 else 0.0

        noise_var = estimate_variance(
            sums.squares - sums.by_path, sums.n - sums.n_paths
        )
        path_excess_ss = (
            sums.by_path - sums.by_host - (sums.n_paths - sums.n_hosts) * noise_var
        )
        path_var = estimate_variance(path_excess_ss, sums.n - sums.path_size)
        host_excess_ss = (
            sums.by_host - sums.total**2 / sums.n - (sums.n_hosts - 1) * noise_var
        )
        host_excess_ss -= (sums.path_size - sums.n_squared / sums.n) * path_var
        host_var = estimate_variance(
            host_excess_ss, sums.n - sums.host_squared / sums.n
        )
        return cls(sums.total / sums.n, host_var, path_var, max(noise_var, EPSILON))

    def weight(self, n: Column) -> Column:
        """Return the precision with which a path of `n` documents estimates its host's mean."""
        return n / (self.noise_variance + n * self.path_variance)

    def pull(self, n: Column, total: Column, prior_mean: Column | float) -> Column:
        """Return the precision-weighted residual of a path's mean score from `prior_mean`."""
        return (total - n * prior_mean) / (self.noise_variance + n * self.path_variance)


def pool_scores(scored_docs: DataFrame, max_shift: float = 3.0) -> DataFrame:
    """Adjust any classifier's `text_score` by partial pooling over `host` and `path`.

    Returns `doc_key`, `text_score`, `host_quality`, `path_quality` and the combined `score`. A null
    host or path forms its own group, and a null score defaults to 0.5. The log-odds adjustment is
    capped at `max_shift`, so a site can flip borderline predictions but not confident ones.
    """
    site_cols = [isnull("host"), "host", isnull("path"), "path"]
    df = scored_docs.select(
        "doc_key",
        coalesce("text_score", lit(0.5)).alias("text_score"),
        xxhash64(*site_cols[:2]).alias("host_key"),
        xxhash64(*site_cols).alias("path_key"),
    )
    text_score = col("text_score")
    n = col("n")
    total = col("total")
    path_stats = df.groupBy("host_key", "path_key").agg(
        count("*").alias("n"),
        F.sum(text_score).alias("total"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = write_scratch(path_stats, "path-sums")
    prior = Prior.estimate(path_stats)

    precision = prior.weight(n)
    residual = prior.pull(n, total, prior.mean)
    host_stats = path_stats.groupBy("host_key").agg(
        F.sum(precision).alias("weight"), F.sum(residual).alias("pull")
    )
    site_stats = join_lookup(path_stats, host_stats, ["host_key"]).drop("host_key")

    loo_precision = col("weight") - precision + prior.weight(n - 1)
    loo_residual = (
        col("pull") - residual + prior.pull(n - 1, total - text_score, prior.mean)
    )
    host_effect = (
        prior.host_variance * loo_residual / (1 + prior.host_variance * loo_precision)
    )
    path_effect = prior.path_variance * prior.pull(
        n - 1, total - text_score, col("host_quality")
    )
    shift = _logit(col("path_quality")) - _logit(lit(prior.mean))
    shift = least(greatest(shift, lit(-max_shift)), lit(max_shift))
    return (
        join_lookup(df, site_stats, ["path_key"])
        .withColumn("host_quality", prior.mean + host_effect)
        .withColumn("path_quality", col("host_quality") + path_effect)
        .withColumn("score", _sigmoid(_logit(text_score) + shift))
        .select("doc_key", "text_score", "host_quality", "path_quality", "score")
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Return the `pool_scores` columns for every row, plus `kept` (`score >= min_score`).

    `labels` maps `doc_id` to `label`: 1 for good quality, 0 otherwise. The text classifier is
    trained on at most `max_examples` of them; priors and posteriors use all rows, including
    duplicates. An empty text is scored with all metrics at 0. With no labels every score is 0.5,
    and with labels of only one class every text is predicted as that class.
    """
    site_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    metrics = write_scratch(
        compute_text_metrics(select_keyed_texts(docs, *site_cols)), "measurements"
    )
    scored_docs = metrics.withColumn(
        "text_score", _fit_text_scorer(metrics, labels, max_examples)
    )
    return pool_scores(scored_docs).withColumn("kept", col("score") >= min_score)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `classify_quality` marks as `kept`."""
    return anti_join_docs(
        docs, classify_quality(docs, labels, host, path).filter("NOT kept")
    )
