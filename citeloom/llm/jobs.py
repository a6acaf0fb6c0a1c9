"""Jobs that run the text operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
    zeroifnull,
)

from citeloom.llm.boilerplate import drop_boilerplate, visible_text
from citeloom.llm.chat import format_chats
from citeloom.llm.decontamination import find_contamination
from citeloom.llm.languages import identify_languages, train_language_filters
from citeloom.llm.mixing import Mix, cyclic_weights, mix_sources
from citeloom.llm.near_duplicates import find_near_duplicates
from citeloom.llm.passages import remove_repeated_passages
from citeloom.llm.quality import COUNTS, RATIOS, evaluate_quality
from citeloom.llm.token_counts import count_tokens
from citeloom.llm.token_files import read_token_files, write_token_files
from citeloom.llm.tokenizing import tokenizer_file
from citeloom.scratch import resolve_output_folder
from citeloom.sources.corpus import Corpus

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = COUNTING_TOKENIZER,
    cache_dir: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    Runs with the same `cache_dir` reuse cached counts. If it is omitted, the cache starts empty.
    """
    docs = Corpus(spark, data_dir).scan("documents")
    cache_path = resolve_output_folder(spark, cache_dir, "token_counts")
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    counts = count_tokens(docs, tokenizer_file(tokenizer), cache_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and evaluate the quality rules.

    `base_failed` flags documents that are too short or too repetitive.
    """
    base_failed = arrays_overlap("failed_rules", lit(["n_words", "repeat_word_ratio"]))
    return evaluate_quality(Corpus(spark, data_dir).scan("documents")).select(
        "doc_id",
        *COUNTS,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        *RATIOS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(
        corpus.scan("documents"), corpus.scan("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def pages_without_boilerplate(
    spark: SparkSession, data_dir: str, *, max_ratio: float = 0.01
) -> DataFrame:
    """Extract each web page's visible text and drop boilerplate lines repeated across its site."""
    pages = Corpus(spark, data_dir).scan("pages")
    texts = pages.select("page_id", "url", visible_text(col("html")).alias("text"))
    return drop_boilerplate(texts, max_ratio=max_ratio)


def formatted_chats(
    spark: SparkSession, data_dir: str, *, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Format each conversation as token ids, with a loss mask on the assistant's messages."""
    return format_chats(
        Corpus(spark, data_dir).scan("conversations"), tokenizer_file(tokenizer)
    )


def training_mix(docs: DataFrame) -> Mix:
    """Mix sources with round-robin weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), budget_ratio=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their targets and report the number of words sampled per document."""
    mix = training_mix(Corpus(spark, data_dir).scan("documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Deduplicate long passages, keeping only the first occurrence of each."""
    docs = Corpus(spark, data_dir).scan("documents")
    deduplicated = remove_repeated_passages(docs, min_words=min_words)
    has_repeat = (col("n_repeated_words") > 0).alias("has_repeat")
    return deduplicated.select(
        "doc_id", has_repeat, *deduplicated.drop("doc_id").columns
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    tokens_dir = f"{resolve_output_folder(spark, output_dir, 'token_files')}/tokens"
    write_token_files(docs, tokens_dir, tokenizer_file(tokenizer), end_id=END_ID)
    written = read_token_files(spark, tokens_dir, packed=True)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = TRAINING_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids to the `tokens` directory and verify them."""
    return export_tokens(
        Corpus(spark, data_dir).scan("documents"), output_dir, tokenizer
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, min_percent: int = 75
) -> DataFrame:
    """Assign a near-duplicate group id to each document."""
    docs = Corpus(spark, data_dir).scan("documents")
    return find_near_duplicates(docs, min_percent=min_percent).drop("key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters on an 80% split and predict the language of every document."""
    docs = Corpus(spark, data_dir).scan("documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
