"""Jobs that run each operator on the full corpus tables in a directory, with compact per-row output.

Texts, token ids and payloads are reported as digests, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from forecourt.llm.bpe import Vocabulary, decode_ids, encode_texts
from forecourt.llm.columns import text_or_empty, word_count
from forecourt.llm.language import LanguageModel
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_duplicates import NearDuplicateConfig, group_near_duplicates
from forecourt.llm.passages import remove_repeated_passages
from forecourt.llm.quality import QualityModel, extract_text_features
from forecourt.llm.search import PivotIndex, quantize
from forecourt.llm.sharding import assign_shards
from forecourt.llm.warc import read_archives, write_archives
from forecourt.sources.scratch import materialize, new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3

# Matches any run of whitespace other than a single space.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict every document's language.

    ``lang_pred`` is always the top prediction; ``rejected`` flags predictions with a low margin.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", (_fold_id(3) == 1).alias("held_out"), "text", "lang")
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.identify(docs.drop("lang")).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        "score",
        (col("language") != col("best_language")).alias("rejected"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    encoded = encode_texts(_read_texts(spark, data_dir), vocabulary).drop("text")
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), _IRREGULAR_SPACE_PATTERN, " ")
    )
    return remove_repeated_passages(_read_texts(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 80% of their four-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), NearDuplicateConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight sources 1, 2, 3, 1, ... at the same total word count, with up to three copies."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return mix_sources(sizes, SOURCE_WEIGHTS, col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "rate",
        "copies",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 16 equal-count shards, clustered by source, language and size."""
    text = text_or_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        materialize(docs), ("source", "lang", "size"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten top-scoring neighbors of each embedding whose id is a multiple of 100.

    Self-matches are excluded.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return PivotIndex.build(vectors).search(queries, k=10, skip_own_id=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels of four fifths of the documents and score every document's quality."""
    features = materialize(
        _read_texts(spark, data_dir).select(
            "doc_id", extract_text_features("text").alias("statistics")
        )
    )
    model = QualityModel.fit(features.join(training_labels(spark, data_dir), "doc_id"))
    scored = features.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and quality ``label`` for the labeled documents in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    return labels.select("doc_id", col("quality").alias("label")).distinct()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
