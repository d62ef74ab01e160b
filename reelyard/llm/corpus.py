"""Corpus table loading and production settings shared by the jobs and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelyard.llm.encoding import Encoder
from reelyard.llm.mixing import MixConfig
from reelyard.llm.url_filter import ALLOW, BLOCK, UrlRule
from reelyard.session import enable_skew_join_optimization

VOCABULARY = "word_bpe_49k.json"
SHARD_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 4096
MIN_QUALITY_SCORE = 0.7
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Enable skew join optimization on the session and read ``<input_dir>/<name>.parquet``."""
    enable_skew_join_optimization(spark)
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def load_encoder(end_id: int, tokenizer_dir: str | None = None) -> Encoder:
    """Load the production encoder from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"name the folder that holds {VOCABULARY}, or set TOKENIZER_DIR"
        )
    return Encoder.from_file(Path(vocab_dir) / VOCABULARY, end_id, by_word=True)
