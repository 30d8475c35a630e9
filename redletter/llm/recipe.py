"""Production settings for the corpus operators, shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from redletter.llm.domains import predict_domain_posteriors, train_domain_classifier
from redletter.llm.mixing import MixTargets, fit_sampling_rates, tempered_source_weights
from redletter.sources.scratch import materialise
from redletter.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}
SOURCE_EXPONENT = 0.7


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def compute_mixing_rates(
    docs: DataFrame, data_dir: str, token_share: float | None, max_rate: float
) -> DataFrame:
    """Fit sampling rates that target ``DOMAIN_WEIGHTS`` and downweight dominant sources."""
    spark = docs.sparkSession
    corpus = read_table(spark, data_dir, "documents")
    labels = read_domain_labels(spark, data_dir)
    classifier = train_domain_classifier(corpus, labels, list(DOMAIN_WEIGHTS))
    scored_df = materialise(predict_domain_posteriors(docs, classifier), "posteriors")
    source_shares_df = tempered_source_weights(scored_df, SOURCE_EXPONENT)
    targets = MixTargets(
        domain_targets(scored_df), source_shares_df, token_share, max_rate
    )
    return fit_sampling_rates(scored_df, classifier.domains, targets)


def domain_targets(scored_df: DataFrame) -> dict[str, float]:
    """Cap non-clean ``DOMAIN_WEIGHTS`` at their current shares and assign the rest to ``clean``."""
    tokens = [
        F.sum(col("n_tokens") * col("posterior")[d]) for d in range(len(DOMAIN_WEIGHTS))
    ]
    shares = scored_df.agg(
        *[try_divide(count, F.sum("n_tokens")) for count in tokens]
    ).first()
    capped_weights = {
        name: min(weight, share or 0.0)
        for (name, weight), share in zip(DOMAIN_WEIGHTS.items(), shares, strict=True)
        if name != "clean"
    }
    return {"clean": 1 - sum(capped_weights.values())} | capped_weights


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``domain`` of each labelled ``doc_id``, or null if its labels are inconclusive."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "clean")
    )
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
