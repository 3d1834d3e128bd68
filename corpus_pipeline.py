"""Convert raw documents to token records: filter, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
but the last return rows of `docs` unmodified, preserving every column. Null text is treated as
empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from capshare.llm import queries
from capshare.llm.decontamination import drop_contaminated
from capshare.llm.jaccard_join import drop_near_duplicates
from capshare.llm.mixing import mix_sources
from capshare.llm.quality_classifier import drop_low_quality
from capshare.llm.tables import BENCHMARK, DOCUMENTS
from capshare.sources.outputs import write_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Duplicates are kept or dropped together."""
    labels = queries.load_labels(spark, sf_dir, "quality")
    return drop_low_quality(docs, labels, *map(col, queries.SITE_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Empty texts are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts never match."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet the per-source targets. Empty texts are excluded."""
    return mix_sources(docs, queries.MIX_CONFIG)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token record per row, including duplicates, then read back and list the records."""
    return queries.write_and_verify(docs, output_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_records", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read.

    Token records are written to `output_dir`, which must not exist (default: shared scratch space).
    """
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        options = {"output_dir": output_dir} if stage is encode else {}
        docs = write_scratch(stage(spark, docs, sf_dir, **options), name)
    return docs
