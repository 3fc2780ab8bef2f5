"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from forecourt.llm import jobs
from forecourt.llm.bpe import Vocabulary, encode_texts
from forecourt.llm.columns import (
    pack_row,
    unpack_row,
    with_packed_text_emptied,
    word_count,
)
from forecourt.llm.mixing import mix_sources, explode_copies
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.passages import remove_repeated_passages
from forecourt.llm.quality import QualityModel, extract_text_features
from forecourt.sources.scratch import materialize_result

# Shorter duplicates are mostly common phrases, which should stay in the training data.
PASSAGE_WINDOW_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    features_df = docs.select(
        "doc_id", extract_text_features("text").alias("statistics")
    )
    model = QualityModel.fit(
        features_df.join(jobs.training_labels(spark, sf_dir), "doc_id")
    )
    return docs.filter(model.score_text("text") >= jobs.QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ID in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Documents with no words or
    no ID are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and update ``n_chars``.

    Documents with every word removed are dropped. Documents that had no words are kept unchanged.
    """
    packed_df = pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    deduped_df = remove_repeated_passages(
        with_packed_text_emptied(packed_df, "text"), PASSAGE_WINDOW_WORDS
    )
    filtered_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    return unpack_row(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights (1, 2, 3, 1, ...). Copies keep their ID."""
    packed_df = pack_row(docs, doc_id=col("doc_id"), source=col("source"))
    mixed_df = mix_sources(packed_df, jobs.SOURCE_WEIGHTS, word_count(col("row.text")))
    return unpack_row(explode_copies(mixed_df))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = encode_texts(docs, Vocabulary.load(jobs.VOCABULARY_FILE))
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage reads the previous stage's Parquet output, which is deleted once consumed.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return jobs.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
