"""Whitespace tokenization: a word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from reelyard.llm.tasks import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, dictionary-encoded so that each distinct word is processed only once.

    Text `i` consists of ``vocabulary[code] for code in codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )
