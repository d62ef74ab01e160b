"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelyard.llm.tasks import lengths_to_offsets
from reelyard.llm.words import Words

MAX_CACHED_WORDS = 350_000
MAX_CACHED_WORD_LENGTH = 64

LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
TRAILING_MARKS = '.,;:!?")#$%&*'


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer for use on executors. Appends `end_id` to each text and adds no other special tokens.

    With `by_word`, each distinct word is encoded once and cached, which is many times faster. The ids are the same as
    long as the tokenizer ignores case, drops whitespace, and splits on whitespace and between letters and punctuation.
    """

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Encoder":
        encoder = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        encode = _load_tokenizer(encoder.definition).of_text
        if by_word and encode(" It's 1,\n\tMore!! ") != b"".join(
            map(encode, ["it's", "1,", "more", "!!"])
        ):
            raise ValueError(f"{path} can't be applied word by word")
        return encoder

    @property
    def id_bits(self) -> int:
        """The minimum bit width needed to store any token id."""
        return max(
            1,
            self.end_id,
            *_load_tokenizer(self.definition).tokenizer.get_vocab().values(),
        ).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Null texts are treated as empty."""
        tokenizer = _load_tokenizer(self.definition)
        end_token = _pack_ids([self.end_id])
        if not self.by_word:
            parts = [
                tokenizer.of_text(text or "") + end_token for text in texts.to_pylist()
            ]
            return (
                np.frombuffer(b"".join(parts), "<u4"),
                lengths_to_offsets(list(map(len, parts))) // 4,
            )
        words = Words.of(texts)
        encoded_vocab = pa.concat_arrays(
            [tokenizer.of_words(words.vocabulary), pa.array([end_token])]
        )
        encoded = encoded_vocab.take(
            np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        )
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy())[
                words.bounds + np.arange(len(texts) + 1)
            ]
            // 4
        )
        return np.frombuffer(encoded.buffers()[2], "<u4", offsets[-1]), offsets


class _ShortTextCache(dict):
    """Memoizes an encoding function, caching results for short texts only."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(text) <= MAX_CACHED_WORD_LENGTH:
            self[text] = ids
        return ids

    def of_all(self, texts: pa.Array) -> pa.BinaryArray:
        dict_array = texts.dictionary_encode()
        unique_texts = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        return pa.array(list(map(self.__getitem__, unique_texts)), pa.binary()).take(
            dict_array.indices
        )


class _LoadedTokenizer:
    """A process-local tokenizer. Token ids are packed as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._stems, self._others = _ShortTextCache(self._of_stem), _ShortTextCache(
            self.of_text
        )

    def of_text(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words, caching stems and trailing punctuation separately.

        Most words are a Latin-letter stem plus punctuation, and there are far fewer distinct stems than words.
        """
        stems = pc.ascii_rtrim(words, TRAILING_MARKS)
        suffixes = pc.utf8_ltrim(words, LATIN_LETTERS)
        can_split = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stems = pc.if_else(can_split, pc.ascii_lower(stems), "")
        remainders = pc.if_else(can_split, suffixes, words)
        return pc.binary_join_element_wise(
            self._stems.of_all(stems), self._others.of_all(remainders), b""
        )

    def _of_stem(self, stem: str) -> bytes:
        """Encode a stem directly with the model. Stems need no further splitting, so this skips most of the cost."""
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(stem.translate(self._letter_forms))
            ]
            if stem
            else []
        )

    @cached_property
    def _letter_forms(self) -> dict[int, str]:
        normalize = self.tokenizer.normalizer.normalize_str
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in LATIN_LETTERS
        }


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> _LoadedTokenizer:
    return _LoadedTokenizer(definition)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
