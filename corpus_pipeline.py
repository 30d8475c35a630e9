"""Pipeline that turns raw documents into the token IDs of a training data mix.

Each stage reads the previous stage's output. Results are checkpointed as Parquet in the shared
scratch directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from redletter.llm.bpe import encode_texts
from redletter.llm.columns import text_or_empty
from redletter.llm.exact_dedup import drop_exact_duplicates
from redletter.llm.jaccard_join import drop_near_duplicates
from redletter.llm.mixing import apply_sampling_rates
from redletter.llm.recipe import BYTE_TOKENIZER, compute_mixing_rates, tokenizer_file
from redletter.llm.repetition import drop_repetitive
from redletter.llm.shingles import Similarity
from redletter.sources import files
from redletter.sources.scratch import new_scratch_folder, scratch_scope
from redletter.sources.tables import read_table

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=80)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or too repetitive."""
    return drop_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample the target weights allow. Upsampling would reintroduce duplicates."""
    return apply_sampling_rates(
        docs, compute_mixing_rates(docs, sf_dir, token_share=None, max_rate=1)
    )


def bpe_encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token IDs and flag whether they decode back to its text."""
    encoded_df = encode_texts(docs, tokenizer_file(BYTE_TOKENIZER), with_decoded=True)
    round_trip = (col("decoded") == text_or_empty()).alias("round_trip")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("bpe_encode", bpe_encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(files.join(scratch_dir, name))
        docs = spark.read.parquet(files.join(scratch_dir, name))
    return docs
