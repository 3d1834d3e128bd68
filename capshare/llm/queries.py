"""Jobs that run each operator with its production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, lit, struct

from capshare.llm import quality_rules
from capshare.llm.decontamination import flag_contaminated
from capshare.llm.documents import with_doc_id
from capshare.llm.jaccard_join import JaccardJoin
from capshare.llm.mixing import MixConfig, plan_mix
from capshare.llm.quality_classifier import classify_quality
from capshare.llm.substring_dedup import remove_duplicate_spans
from capshare.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from capshare.llm.token_counts import TokenLedger, count_tokens
from capshare.llm.token_records import TokenRecordDataset
from capshare.llm.tokenizing import Encoder, get_tokenizer_path
from capshare.llm.toxicity import fit_toxicity
from capshare.llm.url_filters import apply_url_rules
from capshare.runtime import collect_small, new_scratch_path
from capshare.sources.outputs import report

TRAINING_TOKENIZER = "byte_bpe_50k.json"
CASELESS_TOKENIZER = "word_bpe_49k.json"
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget_ratio=1.5, max_epochs=2)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Documents have no URL, so `source` is a proxy for the host and `lang` for the path (on a crawled
# site, the first path segment is the language).
SITE_COLUMNS = ("source", "lang")


def load_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load `doc_id` and the given column of the labels table, aliased as `label`."""
    return LABELS.load(spark, data_dir).select("doc_id", col(column).alias("label"))


def load_ledger_encoders(tokenizer_dir: str | None = None) -> list[Encoder]:
    """Load the encoders for which the ledger tracks corpus token totals."""
    return [
        Encoder(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)),
        Encoder(get_tokenizer_path(CASELESS_TOKENIZER, tokenizer_dir), by_piece=True),
    ]


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deleted: DataFrame | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit a batch of documents to the token ledger and return the ledger's totals.

    `data_dir` is used as the batch id, so reruns are idempotent.
    """
    ledger = TokenLedger(spark, output_dir or new_scratch_path(spark, "token-ledger"))
    counts = count_tokens(
        DOCUMENTS.load(spark, data_dir), load_ledger_encoders(tokenizer_dir)
    )
    ledger.commit(data_dir, counts, deleted)
    return ledger.totals()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return with_doc_id(plan_mix(DOCUMENTS.load(spark, data_dir), MIX_CONFIG))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs = DOCUMENTS.load(spark, data_dir)
    benchmark = BENCHMARK.load(spark, data_dir)
    return with_doc_id(flag_contaminated(docs, benchmark))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard >= 0.9 on three-word shingles."""
    join = JaccardJoin(DOCUMENTS.load(spark, data_dir), width=3, threshold=0.9)
    return with_doc_id(join.components())


def write_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token records, then read them back and return per-record metadata."""
    spark = docs.sparkSession
    dataset = TokenRecordDataset(
        spark, output_dir or new_scratch_path(spark, "token-records")
    )
    dataset.write(docs, Encoder(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)))
    return dataset.scan().select("doc_id", "start", "n_tokens", "ids_crc32")


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records and return their offsets, lengths and checksums."""
    return write_and_verify(DOCUMENTS.load(spark, data_dir), output_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the ids from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, load_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    scores = with_doc_id(model.score(docs))
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text and site, and flag whether it is kept."""
    docs = DOCUMENTS.load(spark, data_dir)
    labels = load_labels(spark, data_dir, "quality")
    scores = with_doc_id(classify_quality(docs, labels, *map(col, SITE_COLUMNS)))
    return scores.select(
        "doc_id", "kept", "score", "text_score", "host_quality", "path_quality"
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rule ledger, report per-rule ablations, and apply the standard policy."""
    ledger_dir = output_dir or new_scratch_path(spark, "rule-ledger")
    ledger = quality_rules.RuleLedger.write(DOCUMENTS.load(spark, data_dir), ledger_dir)
    ablations = ledger.ablations(
        [
            quality_rules.BASE_POLICY,
            quality_rules.STANDARD_POLICY,
            quality_rules.STRICT_POLICY,
        ]
    )
    ablation_rows = [row.asDict() for row in sorted(collect_small(ablations))]
    report(spark, ledger_dir, "ablations", {"rules": ablation_rows})
    return with_doc_id(ledger.apply(quality_rules.STANDARD_POLICY)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~ledger.keeps(quality_rules.BASE_POLICY)).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(inline(rules_array)).toDF("host", "path", "verdict")
    return apply_url_rules(PAGES.load(spark, data_dir), rules)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return with_doc_id(remove_duplicate_spans(DOCUMENTS.load(spark, data_dir)))
