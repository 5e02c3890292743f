"""Filter, deduplicate, mix and tokenize raw documents to build a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the schema of ``docs``.
Extra columns pass through regardless of name, and ``n_chars`` is updated when the text changes.
Null text is treated as empty, null ids and sources are valid, and empty input gives empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from wardlake.llm import bpe, jaccard, mixing, repeats, rules
from wardlake.llm.queries import BPE_FILE, MIX_CONFIG, read_table, get_tokenizer_path
from wardlake.llm.rows import WORD_PATTERN
from wardlake.llm.staging import store

# A repeated run of more than 50 words counts as a duplicate, even if it is under 400 bytes.
PASSAGE_WORDS = 51


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or lose too much text.

    Empty documents are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _apply_text_operator(docs, lambda df: rules.apply_rules(df).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Documents without words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 400+ bytes or 51+ words; drop documents that lose all words.

    Shorter documents are unchanged. Longer ones in duplicate rows match each other and are dropped.
    """
    has_content = (size("removed") == 0) | col("kept_text").rlike(WORD_PATTERN)

    def remove_passages(df: DataFrame) -> DataFrame:
        return repeats.remove_repeats(df, word_window=PASSAGE_WORDS).filter(has_content)

    return _apply_text_operator(docs, remove_passages)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per pass that samples it, with only the sampled words.

    Documents without words are never sampled. Duplicate rows are counted separately.
    """
    return _update_n_chars(mixing.mix_sources(docs, **MIX_CONFIG).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and a SHA-256 digest of the decoded text.

    All rows are kept. Empty text produces no tokens.
    """
    encoded = bpe.round_trip(docs, get_tokenizer_path(BPE_FILE))
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each one's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and replace ``text`` with the resulting ``kept_text``.

    Pass-through columns are temporarily renamed so that output columns cannot overwrite them.
    """
    required_cols = ("doc_id", "text", "source")
    aliases = [
        name if name in required_cols else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    result = operator(docs.toDF(*aliases)).withColumn("text", col("kept_text"))
    return _update_n_chars(result.select(*aliases).toDF(*docs.columns))


def _update_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
