"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    trim,
    xxhash64,
)

from redletter.llm.bpe import encode_texts
from redletter.llm.columns import collapse_whitespace, text_or_empty
from redletter.llm.exact_dedup import find_copies
from redletter.llm.jaccard_join import JaccardJoin
from redletter.llm.language import identify_language, train_language_model
from redletter.llm.main_text import extract_main_text
from redletter.llm.recipe import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    compute_mixing_rates,
    tokenizer_file,
)
from redletter.llm.repetition import evaluate_repetition
from redletter.llm.sharding import Sharding, write_shards
from redletter.llm.shingles import Similarity
from redletter.llm.substring_dedup import remove_repeated_passages
from redletter.llm.token_shards import write_token_shards
from redletter.operators.skew import repartition_small_scan
from redletter.sources import files
from redletter.sources.scratch import materialise, new_scratch_folder
from redletter.sources.tables import read_table

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
END_OF_DOCUMENT = 1
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, percent=90)
PASSAGE_WORDS = 20


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 40 size-balanced shards, co-locating duplicates, and read them back."""
    text = text_or_empty()
    size = octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = _read_documents(spark, data_dir).withColumns(
        {"size": size, "text_hash": xxhash64(text)}
    )
    shards = write_shards(
        records,
        Sharding(N_SHARDS, key="text_hash", size="size"),
        files.join(new_scratch_folder(spark, "shards"), "corpus"),
        keys=materialise(records.select("doc_id", "size", "text_hash"), "shard-keys"),
    )
    return shards.select(
        "doc_id",
        size.alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(_read_documents(spark, data_dir).filter(~held_out))
    return identify_language(_read_texts(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    shards = write_token_shards(
        _read_documents(spark, data_dir),
        files.join(new_scratch_folder(spark, "tokens"), "corpus"),
        tokenizer_file(WORD_TOKENIZER),
        end_id=END_OF_DOCUMENT,
        word_by_word=True,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return JaccardJoin(
        _read_texts(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).components()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return per-document word counts and a remaining-text hash."""
    deduplicated_df = remove_repeated_passages(
        _read_texts(spark, data_dir), PASSAGE_WORDS
    )
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_copies(_read_documents(spark, data_dir))


def soft_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors and sampling rate for a corpus-sized mix."""
    return compute_mixing_rates(
        _read_documents(spark, data_dir), data_dir, token_share=1, max_rate=4
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
        "dup_line_chars",
        "dup_ngram_chars",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's BPE token ids and decoded text."""
    docs = _read_texts(spark, data_dir)
    return encode_texts(docs, tokenizer_file(BYTE_TOKENIZER), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
