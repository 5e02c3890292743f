"""Jobs that apply each operator to a full table in a data directory and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from wardlake.llm import (
    bpe,
    embeddings,
    jaccard,
    mixing,
    quality,
    repeats,
    rules,
    toxicity,
    unigram,
    urls,
)
from wardlake.llm.staging import store

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
# The weights are cycled over the sources, sorted by name.
MIX_CONFIG = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}
# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)
# DuckDB SQL equivalent of :func:`evaluate_url_rules`.
URL_VERDICTS_SQL = f"""
WITH rules (verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels."""
    is_holdout = _is_in_holdout_fold(2, folds=4)
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    features_df = store(quality.with_text_statistics(texts_df).drop("text"))
    labels_df = _read_labels(spark, data_dir, "quality").filter(~is_holdout)
    model = quality.fit_quality_model(features_df.join(labels_df, "doc_id"))
    return quality.score_quality(features_df, model).select(
        "doc_id", is_holdout, "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.95, its duplicate group and keep flag."""
    return embeddings.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def evaluate_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page, with the matching rule."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    policy_df = spark.range(1, numPartitions=1).select(inline(rules_array))
    verdicts_df = urls.filter_urls(
        read_table(spark, data_dir, "pages"), policy_df.toDF("verdict", "host", "path")
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether enough remains after boilerplate line removal."""
    return rules.apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_words",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    is_holdout = _is_in_holdout_fold(0, folds=5)
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        texts_df, _read_labels(spark, data_dir, "toxic").filter(~is_holdout)
    )
    scored_df = toxicity.score_toxicity(texts_df, model)
    return scored_df.select("doc_id", is_holdout, "score", "predicted", "toxic_windows")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(
        texts_df, get_tokenizer_path(BPE_FILE, tokenizer_dir), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the weighted source mix samples from each document."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), **MIX_CONFIG
    ).report()


def compute_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count, with its source and language for budgeting."""
    vocabulary = unigram.read_vocabulary(get_tokenizer_path(PIECE_FILE, tokenizer_dir))
    token_counts_df = unigram.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return token_counts_df.select("doc_id", "n_tokens", "source", "lang")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return each document's removal counts and output digest."""
    texts_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(texts_df).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _is_in_holdout_fold(holdout_fold: int, folds: int) -> Column:
    """Check whether a document's label is held out of training. Null ids are never held out."""
    doc_fold = crc32(col("doc_id").cast("string")) % folds
    return doc_fold.eqNullSafe(holdout_fold).alias("held_out")
