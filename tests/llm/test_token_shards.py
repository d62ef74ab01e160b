import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from reelyard.llm.corpus import load_encoder
from reelyard.llm.encoding import Encoder
from reelyard.llm.token_shards import (
    IDS_PER_BLOCK,
    TokenShard,
    checksum_token_shards,
    pack_bits,
    read_token_shards,
    unpack_bits,
    write_token_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents, table
from tests.support.tables import to_multiset

EDGE_CASE_CHARACTERS = strategies.sampled_from(
    " \t\n\x0b\x1c\x85\u00a0'sΣ\u0301aJÉµ1.!)"
)
EDGE_CASE_CHARACTERS |= strategies.characters(codec="utf-8")


@pytest.fixture(scope="module")
def by_word(tokenizer_dir):
    return load_encoder(2, tokenizer_dir)


@pytest.fixture(scope="module")
def written(spark, by_word, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "with space"
    write_token_shards(
        table(spark, "documents", make_edge_case_documents()), str(output_dir), by_word
    )
    return output_dir


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 20), 2**width - 1
    )
    packed = pack_bits(ids, width)
    assert packed == sum(
        int(value) << (width * n) for n, value in enumerate(ids)
    ).to_bytes(3 * width, "little")
    assert unpack_bits(packed, width).tolist() == [*ids, 0, 0, 0]


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none() | strategies.text(EDGE_CASE_CHARACTERS), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(by_word, plain_ids, texts):
    ids, offsets = by_word.encode(pa.array(texts, pa.string()))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file(path, 0, by_word=True)
    tokenizer = Tokenizer.from_file(str(path))
    ids, _ = Encoder.from_file(path, 0).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.tolist() == [
        value
        for text in EDGE_CASE_TEXTS
        for value in (*tokenizer.encode(text or "").ids, 0)
    ]


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, written, plain_ids):
    rows = read_token_shards(spark, str(written)).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        (n, [*plain_ids(text), 2]) for n, text in make_edge_case_documents()
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    expected = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids)))
        for row in rows
    ]
    assert to_multiset(checksum_token_shards(spark, str(written))) == to_multiset(
        expected
    )


def test_shard_supports_random_access_without_spark(written, plain_ids):
    doc_id, text = max(make_edge_case_documents(), key=lambda row: len(row[1] or ""))
    with TokenShard(
        str(max(written.glob("*.bin"), key=lambda file: file.stat().st_size))
    ) as shard:
        all_ids = shard.ids(0, shard.bounds[-1]).tolist()
        assert shard.width == 16 and len(all_ids) > IDS_PER_BLOCK
        assert shard.document(doc_id).tolist() == [*plain_ids(text), 2]
        for start, end in [
            (0, 0),
            (3, 11),
            (IDS_PER_BLOCK - 2, IDS_PER_BLOCK + 5),
            (len(all_ids) - 1, len(all_ids)),
        ]:
            assert shard.ids(start, end).tolist() == all_ids[start:end]
        with pytest.raises(IndexError):
            shard.ids(0, len(all_ids) + 1)


def test_large_token_id_increases_bit_width_and_full_shards_roll_over(
    spark, tokenizer_dir, tmp_path
):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'a' AS text")
    write_token_shards(
        docs_df, str(tmp_path), load_encoder(70_000, tokenizer_dir), shard_ids=100
    )
    assert any("-0001-" in file.name for file in tmp_path.glob("*.bin"))
    with TokenShard(str(next(tmp_path.glob("*.bin")))) as shard:
        assert shard.width == 17
    assert (
        read_token_shards(spark, str(tmp_path))
        .where("start = 2 * doc_id AND ids[1] = 70000")
        .count()
        == 20_000
    )


def test_ignores_partial_shard_from_failed_task(spark, written):
    partial_shard = written / "shard-000000-0000-lost.bin"
    partial_shard.write_bytes(b"half a block")
    assert checksum_token_shards(spark, str(written)).count() == len(
        make_edge_case_documents()
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(str(partial_shard))


def test_write_raises_if_output_already_exists(spark, written, by_word):
    with pytest.raises(FileExistsError):
        write_token_shards(table(spark, "documents", []), str(written), by_word)
