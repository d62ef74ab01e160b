"""Job entry points. Each runs one operator, with its production parameters, on a full table in the input directory.

Tables are stored as ``<name>.parquet``: `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reelyard.llm.corpus import (
    MIN_QUALITY_SCORE,
    MIX_CONFIG,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    SHARD_END_ID,
    URL_RULES,
    load_encoder,
    read_table,
)
from reelyard.llm.curve_search import find_nearest_by_cosine
from reelyard.llm.exact_search import quantise_vectors, find_top_inner_products
from reelyard.llm.jaccard import find_similar_groups
from reelyard.llm.language import LanguageModel
from reelyard.llm.mixing import compute_sample_counts, prose_ratio
from reelyard.llm.packing import pack
from reelyard.llm.quality import QualityModel, compute_text_statistics
from reelyard.llm.templates import extract_main_text
from reelyard.llm.token_shards import checksum_token_shards, write_token_shards
from reelyard.llm.url_filter import classify_urls
from reelyard.operators.lineage import new_checkpoint_path, stored


def write_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as bit-packed shards, then read them back to return locations and checksums."""
    output_dir = output_dir or new_checkpoint_path(spark, "trial")
    write_token_shards(
        read_table(spark, input_dir, "documents"),
        output_dir,
        load_encoder(SHARD_END_ID, tokenizer_dir),
    )
    return checksum_token_shards(spark, output_dir)


def pack_documents(
    spark: SparkSession,
    input_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack tokenized documents into as few training sequences as possible, splitting only those over `capacity`."""
    docs = read_table(spark, input_dir, "documents")
    return pack(docs, load_encoder(SEQUENCE_END_ID, tokenizer_dir), capacity).drop(
        "ids"
    )


def exact_neighbours(
    spark: SparkSession,
    input_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top `k` quantised embeddings by inner product for each row whose id is a multiple of `query_every`."""
    vectors = quantise_vectors(read_table(spark, input_dir, "embeddings"), scale)
    return find_top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def approximate_neighbours(
    spark: SparkSession,
    input_dir: str,
    k: int = 5,
    query_every: int = 50,
    recall: float = 0.95,
) -> DataFrame:
    """Find approximate nearest neighbours by cosine similarity for each row whose id is a multiple of `query_every`."""
    vectors = read_table(spark, input_dir, "embeddings")
    return find_nearest_by_cosine(
        vectors.where(col("vec_id") % query_every == 0), vectors, k, recall
    )


def mix_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-document sample counts so that each source reaches its target weight, favouring plain prose."""
    return compute_sample_counts(
        read_table(spark, input_dir, "documents"), MIX_CONFIG, prose_ratio(col("text"))
    )


def identify_languages(
    spark: SparkSession, input_dir: str, per_language: int = 1000
) -> DataFrame:
    """Predict every document's language. A third of the documents are held out of training for evaluation."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = LanguageModel.fit(docs.where(~held_out), per_language)
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.identify(col("text")).alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def filter_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to its host's link-propagated trust and distrust scores."""
    return classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)


def group_similar_documents(
    spark: SparkSession, input_dir: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Jaccard similarity of their word shingles."""
    return find_similar_groups(
        read_table(spark, input_dir, "documents"), words, threshold
    )


def score_quality(
    spark: SparkSession, input_dir: str, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Score every document's quality. A quarter of the labels are held out of training for evaluation."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    features = stored(
        docs.select("doc_id", compute_text_statistics(col("text")).alias("statistics"))
    )
    model = QualityModel.fit(
        features, read_table(spark, input_dir, "labels").where(~held_out)
    )
    scored = features.select(
        "doc_id",
        held_out.alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract every page's main text, removing its host's template boilerplate."""
    return extract_main_text(read_table(spark, input_dir, "pages"))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
