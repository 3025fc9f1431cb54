"""Corpus operators applied to full tables with the production settings."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, nvl, regexp_replace, sha2, trim

from gapwise.llm.chat import format_chats
from gapwise.llm.language_model import score_texts, train_model
from gapwise.llm.layout import use_small_batches
from gapwise.llm.mixing import (
    CorpusInventory,
    MixPlan,
    MixSettings,
    plan_mix,
    build_inventory,
    count_sampled_words,
)
from gapwise.llm.near_duplicates import find_near_duplicate_groups
from gapwise.llm.neighbours import build_index, estimate_rerank_share, search
from gapwise.llm.packing import pack_pieces
from gapwise.llm.quality_classifier import (
    extract_document_features,
    fit_discriminant,
    score_quality,
)
from gapwise.llm.quality_rules import fit_label_model, evaluate_quality
from gapwise.llm.shingles import SimilarityConfig
from gapwise.llm.substrings import remove_repeats
from gapwise.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from gapwise.llm.warc import build_page_index, read_archives, write_archives
from gapwise.plans.cluster import create_scratch_folder
from gapwise.sources.tables import EMBEDDINGS, InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

N_NEIGHBOURS = 20
GOOD_SCORE_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(scale=1.5, max_repeats=2)
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=7)
    model = train_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    index = build_index(vectors)
    queries = vectors.where("vec_id % 20 = 0")
    return search(
        index,
        queries,
        N_NEIGHBOURS,
        estimate_rerank_share(index, queries, N_NEIGHBOURS),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop snapshots of other conversations and format the rest as ChatML with training spans."""
    return format_chats(CONVERSATIONS.read(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 3/4 of the labels."""
    features = extract_document_features(_read_documents(spark, data_dir))
    held_out = _is_held_out(one_in=4)
    model = fit_discriminant(features, LABELS.read(spark, data_dir).where(~held_out))
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the production mix samples from each document."""
    inventory = build_inventory(_read_documents(spark, data_dir))
    return count_sampled_words(inventory, plan_production_mix(inventory))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return their positions and checksums."""
    pieces = build_production_pieces(_read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones and hash the remaining words."""
    deduplicated = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    # Skip single spaces: they make up most of the whitespace and are already normalized.
    normalized_text = regexp_replace(
        nvl("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voting rules' keep/drop decision and confidence for each document."""
    docs = _read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_label_model(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page index."""
    folder = create_scratch_folder(spark)
    write_archives(PAGES.read(spark, data_dir), folder)
    return build_page_index(read_archives(spark, folder))


def plan_production_mix(inventory: CorpusInventory) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling through source weights 3, 1 and 2."""
    return plan_mix(
        inventory,
        dict(zip(inventory.source_sizes, cycle(SOURCE_WEIGHTS))),
        MIX_SETTINGS,
    )


def build_production_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the production vocabulary into pieces that fit a sequence."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(VOCABULARY), END_ID, SEQUENCE_TOKENS, by_word=True
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return DOCUMENTS.read(spark, data_dir)


def _is_held_out(one_in: int) -> Column:
    return crc32(col("doc_id").cast("string")) % one_in == 2
