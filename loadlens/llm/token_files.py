"""Store a corpus as one stream of token ids in compressed binary files with random access.

Each task writes its range of documents as shards of bounded size. Numbers are little-endian::

    blocks of ids, see ``pfor``; the last block is padded with its final id
    block index: the start byte offset of each block, then the end offset of the last, i64
    document index: doc_id i64 | tokens i64 | whether doc_id is null u8
    trailer: blocks i64 | documents i64 | "PFORIDS2"

``manifest.json`` lists the shards in order. It is written last and marks the corpus as complete.
"""

import json
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from loadlens.llm.batches import (
    CHUNK_BYTES,
    Batches,
    to_string_array,
    rebatch_by_text_size,
    sizes_to_offsets,
    run_bounds,
)
from loadlens.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from loadlens.llm.tokenizing import ID, Encoder, broadcast_encoder
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import StoragePath
from loadlens.tasks.filestore import Folder

MANIFEST = "manifest.json"

_MAGIC = b"PFORIDS2"
_TRAILER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<i8"), ("is_null", "?")])
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentiles: Sequence[float] = (50, 75, 90, 100),
    tasks: int | None = None,
    shard_text_bytes: int = 1 << 30,
) -> list[dict]:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    Each block uses the bit width that minimizes its size, chosen from the given ``percentiles`` of
    its ids. The texts are shuffled once into at most ``tasks`` range partitions. Each task streams
    its partition to files and starts a new shard after about ``shard_text_bytes``, so the indexes
    that writers and readers hold in memory do not grow with the corpus. Documents are never split
    across shards. Returns the manifest entries.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first. Rows with the
    same id are all kept, ordered by a hash of their text. Empty input produces a manifest with no
    shards. Other columns are ignored. Raises ``FileExistsError`` if the folder already contains a
    corpus.
    """
    if not percentiles or not 0 <= min(percentiles) <= max(percentiles) <= 100:
        raise ValueError("give one or more percentiles between 0 and 100")
    spark = docs_df.sparkSession
    manifest_path = StoragePath(spark, f"{folder}/{MANIFEST}")
    if manifest_path.exists():
        raise FileExistsError(manifest_path.qualified)
    root = StoragePath(spark, folder).qualified
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_shards(batches: Batches) -> Batches:
        output_folder = Folder(root)
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard_batches in enumerate(
            _split_by_size(batches, shard_text_bytes)
        ):
            file_name = f"tokens-{partition_id:06d}-{shard_index:06d}.pfor"
            if not output_folder.put(
                file_name, _encode_shard(shard_batches, get_encoder(), percentiles)
            ):
                raise IsADirectoryError(f"{root}/{file_name}")
            with output_folder.open(file_name) as file:
                shard = ShardReader(file)
                stats = {"documents": len(shard.documents), "tokens": shard.offsets[-1]}
                yield pa.RecordBatch.from_pylist(
                    [{"file": file_name, **stats, "bytes": file.size()}]
                )

    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = texts_df.repartitionByRange(
        tasks or num_shuffle_partitions(spark), *sort_keys
    )
    shards_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shards, "file string, documents long, tokens long, bytes long"
    )
    entries, start = [], 0
    for shard in sorted(shards_df.collect()):
        entries.append(shard.asDict() | {"start": start})
        start += shard.tokens
    manifest_path.publish_text("".join(f"{json.dumps(entry)}\n" for entry in entries))
    return entries


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary and can be decoded with ``numpy.frombuffer(ids, "<u4")``.
    """
    root = StoragePath(spark, folder).qualified

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Folder(root).open(entry["file"]) as file:
                yield from _read_documents(ShardReader(file), entry["start"])

    manifest_df = spark.read.schema("file string, start long").json(
        f"{folder}/{MANIFEST}"
    )
    return manifest_df.repartition(num_shuffle_partitions(spark)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access shard reader. Document ``n`` spans tokens ``[offsets[n], offsets[n + 1])``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start = file.size() - struct.calcsize(_TRAILER_FORMAT)
        num_blocks, num_documents, magic = struct.unpack(
            _TRAILER_FORMAT, file.read_at(file.size() - trailer_start, trailer_start)
        )
        if magic != _MAGIC:
            raise ValueError("not a whole shard of token ids")
        doc_index_start = trailer_start - num_documents * _DOCUMENT_DTYPE.itemsize
        self._block_starts = self._read(
            doc_index_start - 8 * (num_blocks + 1), doc_index_start
        ).view("<i8")
        self.documents = self._read(doc_index_start, trailer_start).view(
            _DOCUMENT_DTYPE
        )
        self.offsets = sizes_to_offsets(self.documents["tokens"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in a non-empty range, reading only the blocks that contain them."""
        bounds = self._block_starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        ids = decode_blocks(self._read(bounds[0], bounds[-1]), bounds[:-1] - bounds[0])
        return ids[start % BLOCK_SIZE :][: stop - start].astype(ID, copy=False)

    def _read(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(stop - start, start), np.uint8)


def _split_by_size(batches: Batches, target_bytes: int) -> Iterator[Batches]:
    """Group consecutive rows into about ``target_bytes``. Exhaust each group before the next."""
    chunks = rebatch_by_text_size(batches, min(target_bytes, CHUNK_BYTES))

    def iter_group(first_chunk: pa.RecordBatch) -> Batches:
        total_bytes = 0
        for chunk in chain([first_chunk], chunks):
            yield chunk
            if (total_bytes := total_bytes + chunk.nbytes) >= target_bytes:
                return

    return map(iter_group, chunks)


def _encode_shard(
    batches: Batches, encoder: Encoder, percentiles: Sequence[float]
) -> Iterator[bytes]:
    doc_entries, all_block_sizes = [], []

    def iter_full_blocks() -> Iterator[np.ndarray]:
        remainder = np.zeros(0, ID)
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encoder.encode(batch["text"])
            columns = (
                batch["doc_id"].fill_null(0),
                np.diff(offsets),
                batch["doc_id"].is_null(),
            )
            doc_entries.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
            ids = np.concatenate([remainder, ids])
            full_blocks, remainder = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
            yield full_blocks
        yield np.append(remainder, remainder[-1:].repeat(-len(remainder) % BLOCK_SIZE))

    for ids in filter(len, iter_full_blocks()):
        data, block_sizes = encode_blocks(ids, percentiles)
        all_block_sizes.append(block_sizes)
        yield data.tobytes()
    block_starts = sizes_to_offsets(np.concatenate(all_block_sizes))
    doc_index = np.concatenate(doc_entries)
    yield block_starts.astype("<i8").tobytes()
    yield doc_index.tobytes()
    yield struct.pack(_TRAILER_FORMAT, len(block_starts) - 1, len(doc_index), _MAGIC)


def _read_documents(shard: ShardReader, shard_start: int) -> Batches:
    for start, end in pairwise(run_bounds(shard.offsets[1:] // _TOKENS_PER_BATCH)):
        doc_index = shard.documents[start:end]
        offsets = shard.offsets[start : end + 1]
        ids = shard.tokens(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_index["doc_id"].copy(), mask=doc_index["is_null"].copy()
                ),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_string_array(ids, offsets - offsets[0], pa.binary()),
            }
        )
