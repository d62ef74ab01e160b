"""Binary shards of token ids, bit-packed at the minimum width for the vocabulary.

A folder contains the shard files and a Parquet `manifest` table that lists them. The shard layout is little-endian:

    blocks          fixed-width token ids, `block_ids` per block except the last
    block offsets   int64: the byte offset of each block, followed by the end offset of the last
    document ids    int64 per document; null ids come first and are stored as 0
    document bounds int64: the offset of each document's first token, followed by the total token count
    footer          see `FOOTER`

Each task attempt writes uniquely named files, and only attempts that Spark accepts are recorded in the manifest.
A lost executor may therefore leave an orphan file, but never a corrupt or duplicate shard.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from reelyard.llm.encoding import Encoder
from reelyard.llm.tasks import Columns, lengths_to_offsets, map_tasks
from reelyard.operators.joins import repartition_for_fanout, get_parallelism
from reelyard.operators.lineage import materialize
from reelyard.operators.ranking import running_totals
from reelyard.sources.files import HadoopFolder

MAGIC = b"TOKBITS1"
# Block count, document count, null doc_id count, ids per block, bits per id, MAGIC.
FOOTER = struct.Struct("<QQQII8s")
IDS_PER_BLOCK = 1 << 16
IDS_PER_SHARD = 1 << 28
MAX_DOCS_PER_SHARD = 1 << 20
IDS_PER_READ = 1 << 21


def write_token_shards(
    docs: DataFrame, path: str, encoder: Encoder, shard_ids: int = IDS_PER_SHARD
) -> None:
    """Tokenize each row's full `text` and write the token ids to a new folder, in ascending `doc_id` order.

    Null or empty text is encoded as just the end token. Null `doc_id`s sort first. Duplicate rows are all written, and
    ties on `doc_id` are broken by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    folder = HadoopFolder(docs.sparkSession, path)
    if folder.holds("manifest"):
        raise FileExistsError(f"{path} already holds token shards")
    sort_keys = col("doc_id"), xxhash64("text")
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
        .repartitionByRange(get_parallelism(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_partition_shards,
        uri=folder.uri,
        encoder=encoder,
        width=encoder.id_bits,
        shard_ids=shard_ids,
    )
    ddl = "task INT, part INT, file STRING, last_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT"
    shards = materialize(map_tasks(sorted_docs, write_partition, ddl))
    shards = running_totals(shards, [], ["task", "part"], end=col("n_tokens"))
    manifest = shards.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_docs", "last_doc_id"
    )
    manifest.write.parquet(f"{folder.uri}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document as `doc_id`, `start` (its token offset across all shards), `n_tokens` and `ids`."""
    return _scan_shards(
        spark,
        path,
        lambda ids, bounds: pa.ListArray.from_arrays(bounds, ids),
        "ids ARRAY<INT>",
    )


def checksum_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_token_shards`, but return `ids_crc32` instead of `ids`, for verifying the written data."""
    return _scan_shards(spark, path, checksums, "ids_crc32 BIGINT")


def checksums(ids: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each slice of `ids` delimited by `bounds`, serialized as little-endian uint32."""
    ids = np.ascontiguousarray(ids, "<u4")
    return [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())]


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids at `width` bits each (at most 32), least significant bit first, zero-padded to a multiple of eight ids."""
    id_groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(id_groups), width + 8), np.uint8)
    for lane, (words, shift) in enumerate(_iter_bit_lanes(packed, width)):
        words |= id_groups[:, lane] << shift
    return packed[:, :width].tobytes()


def unpack_bits(data: bytes, width: int) -> np.ndarray:
    """Unpack the output of `pack_bits`, including its zero padding."""
    packed = np.pad(np.frombuffer(data, np.uint8).reshape(-1, width), ((0, 0), (0, 8)))
    id_groups = np.empty((len(packed), 8), np.uint32)
    for lane, (words, shift) in enumerate(_iter_bit_lanes(packed, width)):
        id_groups[:, lane] = (words >> shift) & np.uint64((1 << width) - 1)
    return id_groups.ravel()


class TokenShard:
    """Random-access reader for one shard file, used as a context manager. Does not require a Spark session."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        index_end = self._file.size() - FOOTER.size
        footer = self._file.read_at(FOOTER.size, max(index_end, 0))
        if not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token shard")
        num_blocks, num_docs, num_null_ids, self._block_ids, self.width, _ = (
            FOOTER.unpack(footer)
        )
        index_size = 8 * (num_blocks + 2 * num_docs + 2)
        index = np.frombuffer(
            self._file.read_at(index_size, index_end - index_size), "<i8"
        )
        self._block_offsets, doc_ids, self.bounds = np.split(
            index, [num_blocks + 1, num_blocks + 1 + num_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids)

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`), reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has no ids {start} to {end}")
        first_block, offset = divmod(start, self._block_ids)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-end // self._block_ids)]
        ]
        return unpack_bits(
            self._file.read_at(byte_end - byte_start, byte_start), self.width
        )[offset : offset + end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the shard's first document with this `doc_id`."""
        doc_index = self.doc_ids.index(doc_id).as_py()
        if doc_index < 0:
            raise KeyError(doc_id)
        return self.ids(*self.bounds[doc_index : doc_index + 2])


class _ShardWriter:
    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream, self._width = stream, width
        self._pending = np.empty(0, np.uint32)
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.documents = self.tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self._doc_ids += doc_ids.to_pylist()
        self._lengths += np.diff(bounds).tolist()
        self.documents += len(doc_ids)
        self.tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) > IDS_PER_BLOCK:
            self._write_block()

    def finish(self) -> None:
        self._write_block()
        doc_ids = [doc_id or 0 for doc_id in self._doc_ids]
        index = np.concatenate(
            [
                lengths_to_offsets(self._block_sizes),
                doc_ids,
                lengths_to_offsets(self._lengths),
            ]
        )
        counts = len(self._block_sizes), self.documents, self._doc_ids.count(None)
        self._stream.write(
            index.astype("<i8").tobytes()
            + FOOTER.pack(*counts, IDS_PER_BLOCK, self._width, MAGIC)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [IDS_PER_BLOCK])
        self._block_sizes.append(self._stream.write(pack_bits(block, self._width)))


def _write_partition_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    width: int,
    shard_ids: int,
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    for shard_index, first_batch in enumerate(batches):
        filename = f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{folder}/{filename}") as stream:
            writer = _ShardWriter(stream, width)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
                if writer.tokens >= shard_ids or writer.documents >= MAX_DOCS_PER_SHARD:
                    break
            writer.finish()
        yield [partition_id], [shard_index], [filename], batch["doc_id"][-1:], [
            writer.documents
        ], [writer.tokens]


def _scan_shards(
    spark: SparkSession,
    path: str,
    build_column: Callable[[np.ndarray, np.ndarray], object],
    ddl: str,
) -> DataFrame:
    uri = HadoopFolder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{uri}/{entry['file']}") as shard:
                _, batch_starts = np.unique(
                    shard.bounds[:-1] // IDS_PER_READ, return_index=True
                )
                for doc_start, doc_end in pairwise([*batch_starts, len(shard.doc_ids)]):
                    bounds = shard.bounds[doc_start : doc_end + 1]
                    column = build_column(
                        shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    yield shard.doc_ids[doc_start:doc_end], entry["start"] + bounds[
                        :-1
                    ], np.diff(bounds), column

    shards = repartition_for_fanout(
        spark.read.schema("file STRING, start BIGINT").parquet(f"{uri}/manifest"),
        "start",
    )
    return map_tasks(
        shards, read_partition, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {ddl}"
    )


def _iter_bit_lanes(
    packed: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield each lane's 64-bit word view across all rows, along with the lane's bit offset within that word.

    Each row packs eight ids, one per lane, into `width` bytes.
    """
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        yield packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(
            shift
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))
