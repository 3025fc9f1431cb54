"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
but the last return documents. The first stage drops null and empty texts; the second drops
duplicate rows and rows without a ``doc_id``. Extra columns are dropped, a null source is treated
as a separate source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gapwise.llm.layout import use_small_batches
from gapwise.llm.mixing import build_mixed_documents, build_inventory
from gapwise.llm.near_duplicates import drop_near_duplicates
from gapwise.llm.packing import pack_pieces
from gapwise.llm.quality_rules import fit_label_model, filter_by_quality
from gapwise.llm.queries import (
    DOCUMENTS,
    SEQUENCE_TOKENS,
    plan_production_mix,
    build_production_pieces,
)
from gapwise.llm.substrings import remove_repeats
from gapwise.plans.cluster import pin, workspace

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a label model fitted on quality rule votes."""
    use_small_batches(spark)
    return filter_by_quality(docs.select(*OUTPUT_COLUMNS), fit_label_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (0.8 similarity on 5-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs.select(*OUTPUT_COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves empty."""
    use_small_batches(spark)
    deduplicated = remove_repeats(docs.select(*OUTPUT_COLUMNS))
    return _recompute_n_chars(
        deduplicated.where("n_removed = 0 OR n_removed < n_words")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears in two rows."""
    return _recompute_n_chars(
        build_mixed_documents(
            docs.select(*OUTPUT_COLUMNS), plan_production_mix(build_inventory(docs))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk of token IDs a position in a training sequence."""
    use_small_batches(spark)
    return pack_pieces(
        build_production_pieces(docs),
        SEQUENCE_TOKENS,
        key=("doc_id", "start", "doc_tokens"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pin(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *OUTPUT_COLUMNS
    )
