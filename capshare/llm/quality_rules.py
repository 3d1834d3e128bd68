"""Quality rules evaluated once with Spark SQL functions and stored as a failure bitmask.

The results table (the ledger) holds each document's metrics and one bit per rule. A policy is a
mask over those bits, so changing a policy or running a rule ablation never rescans the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from capshare.llm.documents import select_keyed_texts
from capshare.llm.measurements import compute_text_metrics
from capshare.sources import files

# Each rule's failure condition over the text metrics. A rule's position is its bit index.
QUALITY_RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "many_digits": "100 * n_digits > 25 * word_chars",
}


@dataclass(frozen=True)
class QualityPolicy:
    """Reject a document that fails a `fatal` rule, or more than `tolerated` of the `minor` ones."""

    version: str
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0


BASE_POLICY = QualityPolicy("base-1", fatal=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_letters", "mostly_capitals"),
    minor=("repeated_lines", "odd_word_length", "many_digits"),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy("strict-1", fatal=tuple(QUALITY_RULES))


@dataclass(frozen=True)
class RuleLedger:
    """Persisted rule results: the per-document `rows` and the rule names in bit order."""

    rows: DataFrame
    rules: Sequence[str]

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, rules: Mapping[str, str] = QUALITY_RULES
    ) -> "RuleLedger":
        """Write `doc_key`, the text metrics and `failure_bits` for every row to a new directory.

        A null or empty text has all metrics at 0, so it fails `too_few_words`. A value exactly at
        a `QUALITY_RULES` threshold passes, as does a condition that evaluates to null.
        """
        if len(rules) > 63:
            raise ValueError("a ledger holds at most 63 rules")
        bit_exprs = [
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(rules.values())
        ]
        failure_bits = reduce(
            Column.bitwiseOR, map(expr, bit_exprs), lit(0).cast("long")
        )
        results = compute_text_metrics(select_keyed_texts(docs)).withColumn(
            "failure_bits", failure_bits
        )
        results.write.parquet(f"{path}/rows")
        files.write_json(docs.sparkSession, f"{path}/rules.json", dict(rules))
        return cls.read(docs.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "RuleLedger":
        """Load a ledger with the rules it was written with, regardless of the current rules."""
        rules = files.read_json(spark, f"{path}/rules.json")
        if rules is None:
            raise FileNotFoundError(f"{path} holds no finished ledger")
        return cls(spark.read.parquet(f"{path}/rows"), list(rules))

    def mask(self, rules: Sequence[str]) -> int:
        """Return the bitmask for the named rules. Raise `ValueError` if any was not evaluated."""
        if unknown_rules := set(rules) - set(self.rules):
            raise ValueError(
                f"the ledger has no bits for the rules {sorted(unknown_rules)}"
            )
        return sum(1 << bit for bit, name in enumerate(self.rules) if name in rules)

    def keeps(self, policy: QualityPolicy, bits: Column | None = None) -> Column:
        """Return a predicate for whether `bits` (default: `failure_bits`) passes the policy."""
        bits = col("failure_bits") if bits is None else bits
        n_minor_failures = bit_count(bits.bitwiseAND(self.mask(policy.minor)))
        return (bits.bitwiseAND(self.mask(policy.fatal)) == 0) & (
            n_minor_failures <= policy.tolerated
        )

    def apply(self, policy: QualityPolicy) -> DataFrame:
        """Return the ledger's rows with a `kept` flag and the `policy_version` applied."""
        policy_cols = {
            "kept": self.keeps(policy),
            "policy_version": lit(policy.version),
        }
        return self.rows.withColumns(policy_cols)

    def ablations(self, policies: Sequence[QualityPolicy]) -> DataFrame:
        """Report the effect of removing each `rule` from each `policy_version`.

        `n_failed` counts the documents that fail the rule. Removing it recovers `n_recovered`
        documents containing `words_recovered` words. `always_with` is the bitwise AND of the
        failing documents' bitmasks, which identifies rules that make this one redundant;
        `ever_with` is the bitwise OR. The ledger is pre-aggregated to one row per distinct bitmask.
        """
        bits = col("failure_bits")
        bitmask_counts = self.rows.groupBy(bits).agg(
            count("*").alias("n"), F.sum("n_words").alias("w")
        )
        ablation_structs = [
            struct(
                lit(policy.version).alias("policy_version"),
                lit(rule).alias("rule"),
                (bits.bitwiseAND(self.mask([rule])) != 0).alias("fails"),
                (
                    self.keeps(policy, bits.bitwiseAND(~self.mask([rule])))
                    & ~self.keeps(policy)
                ).alias("recovered"),
            )
            for policy in policies
            for rule in (*policy.fatal, *policy.minor)
        ]
        return (
            bitmask_counts.select("*", inline(array(*ablation_structs)))
            .groupBy("policy_version", "rule")
            .agg(
                expr("sum(if(fails, n, 0)) AS n_failed"),
                expr("sum(if(recovered, n, 0)) AS n_recovered"),
                expr("sum(if(recovered, w, 0)) AS words_recovered"),
                expr("bit_and(failure_bits) FILTER (WHERE fails) AS always_with"),
                expr("bit_or(failure_bits) FILTER (WHERE fails) AS ever_with"),
            )
        )
