"""Read and write token ids as binary files that a trainer can memory-map.

A folder contains shards in ascending `doc_id` order, and a Parquet table `manifest` that records each
shard's offset in the global token stream. The shard layout, in little-endian, is:

    ids         concatenated token ids of all documents, 2 bytes each, or 4 for a vocabulary above 65,536
    boundaries  Elias-Fano: 0, then the end offset of each document
    doc_ids     Elias-Fano: each doc_id minus the first
    trailer     the byte sizes of those three sections, the first doc_id, the width of an id, and "QBTOKEN1"

Together the two indexes take about 2 bytes per document, compared with 16 for arrays of 64-bit integers.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from quarterbook.llm.arrays import (
    Ragged,
    chunks,
    lengths_to_offsets,
    slice_text_batches,
)
from quarterbook.llm.blobs import create_file, create_output_dir, open_file
from quarterbook.llm.byte_bpe import TextEncoder, WordEncoder, is_plain_byte_bpe
from quarterbook.llm.corpus import (
    Batches,
    repartition_files,
    map_batches,
    read_corpus,
    tokenizer_file,
    valid_utf8_text,
)
from quarterbook.llm.elias_fano import EliasFano, encode
from quarterbook.session import scratch_folder
from quarterbook.storage import files

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2

_MAGIC = b"QBTOKEN1"
_TRAILER_FORMAT = "<QQQqB8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MANIFEST_SCHEMA = "name string, length bigint, n_documents bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
_DOCUMENTS_AT_ONCE = 8192
_TOKENS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class ShardLimits:
    """Soft limits on shard size. A shard is closed after the batch that reaches either limit."""

    tokens: int = 128_000_000
    documents: int = 500_000


def _tokenise(
    batches: Batches, definition: str, by_word: bool, end_id: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    # A Spark task has one core, but the tokenizers library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = (WordEncoder if by_word else TextEncoder)(definition, end_id)
    for batch in slice_text_batches(batches):
        yield batch["doc_id"].to_numpy().copy(), encoder.encode(batch["text"]).padded(
            0, 1, end_id
        )


def _write_shard(
    path: str, encoded_batches: Iterator[tuple[np.ndarray, Ragged]], limits: ShardLimits
) -> dict:
    """Stream documents into one shard until a limit is reached, and return its manifest metadata."""
    doc_ids, lengths, n_tokens = [], [], 0
    with create_file(path) as shard:
        for batch_doc_ids, token_ids in encoded_batches:
            shard.write(token_ids.values)
            doc_ids.append(batch_doc_ids)
            lengths.append(token_ids.lengths)
            n_tokens += len(token_ids.values)
            if n_tokens >= limits.tokens or sum(map(len, doc_ids)) >= limits.documents:
                break
        doc_ids, width = np.concatenate(doc_ids), token_ids.values.itemsize
        indexes = encode(lengths_to_offsets(np.concatenate(lengths))), encode(
            doc_ids - doc_ids[0]
        )
        trailer = struct.pack(
            _TRAILER_FORMAT,
            n_tokens * width,
            *map(len, indexes),
            doc_ids[0],
            width,
            _MAGIC,
        )
        shard.write(b"".join([*indexes, trailer]))
        counts = {
            "length": shard.tell(),
            "n_documents": len(doc_ids),
            "n_tokens": n_tokens,
        }
    return counts | {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}


def _write_shards(
    batches: Batches, tokenise: partial, folder: str, limits: ShardLimits
) -> Batches:
    encoded_batches = tokenise(batches)
    for shard_idx, first_batch in enumerate(encoded_batches):
        name = f"shard-{TaskContext.get().partitionId():07d}-{shard_idx:05d}.tokens"
        metadata = _write_shard(
            f"{folder}/{name}", chain([first_batch], encoded_batches), limits
        )
        yield pa.RecordBatch.from_pylist([{"name": name} | metadata])


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, write shards to a new folder in `doc_id` order, and return the manifest.

    The manifest is written last and lists the finished shards, so its presence marks the folder as complete.
    A null or empty text produces only the end id, and texts are never truncated. Rows with a null `doc_id`
    are dropped; rows with a duplicate one are all written, ordered by text. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    folder = create_output_dir(spark, folder)
    tokenise = partial(
        _tokenise,
        definition=definition,
        by_word=is_plain_byte_bpe(definition),
        end_id=end_id,
    )
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), valid_utf8_text()
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = map_batches(
        ordered,
        partial(_write_shards, tokenise=tokenise, folder=folder, limits=limits),
        _MANIFEST_SCHEMA,
    )
    # An unpartitioned window is safe here because there is only one small row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: `name`, `length` in bytes, counts, `doc_id` range and global token offset `start`."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


class ShardReader:
    """Random access to the documents of an open shard. Only the two indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("The file is not a complete shard of token ids")
        id_bytes, boundary_bytes, doc_id_bytes, self._first_doc_id, self._width, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        self._file = file
        self._boundaries = EliasFano(file.read_at(boundary_bytes, id_bytes))
        self._doc_ids = EliasFano(file.read_at(doc_id_bytes, id_bytes + boundary_bytes))

    def __len__(self) -> int:
        return len(self._doc_ids)

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        """Return the `doc_id` of each document at positions `[start, stop)`."""
        return (
            self._doc_ids.take(np.arange(start, stop)).view(np.int64)
            + self._first_doc_id
        )

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the shard-relative token offsets of documents `[start, stop)`, including the final end offset."""
        return self._boundaries.take(np.arange(start, stop + 1)).view(np.int64)

    def ids(self, start: int, stop: int) -> Ragged:
        """Read the token ids of documents `[start, stop)`."""
        offsets = self.boundaries(start, stop)
        content = self._file.read_at(
            int(offsets[-1] - offsets[0]) * self._width, int(offsets[0]) * self._width
        )
        return Ragged(
            np.frombuffer(content, f"<u{self._width}").astype("<i4"),
            offsets - offsets[0],
        )

    def runs(self) -> Iterator[tuple[int, int]]:
        """Yield `(start, stop)` document ranges that cover the shard, each small enough to read as one batch."""
        for start in range(0, len(self), _DOCUMENTS_AT_ONCE):
            lengths = np.diff(
                self.boundaries(start, min(start + _DOCUMENTS_AT_ONCE, len(self)))
            )
            yield from (
                (start + chunk.start, start + chunk.stop)
                for chunk in chunks(lengths, _TOKENS_AT_ONCE)
            )


def _read_shards(batches: Batches, with_ids: bool) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["path"]) as file:
            shard = ShardReader(file)
            for doc_range in shard.runs():
                token_ids = shard.ids(*doc_range)
                columns = {
                    "doc_id": shard.doc_ids(*doc_range),
                    "start": entry["start"] + shard.boundaries(*doc_range)[:-1],
                }
                columns |= {
                    "n_tokens": token_ids.lengths,
                    "ids_crc32": np.fromiter(map(zlib.crc32, token_ids), np.int64),
                }
                yield pa.record_batch(
                    columns | {"ids": token_ids.lists()} if with_ids else columns
                )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally the token `ids`.

    `start` is the offset in the global token stream. The checksum is computed over the ids as 32-bit integers.
    """
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "name").alias("path")
    shards = repartition_files(
        read_manifest(spark, folder).select(path, "length", "start")
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return shards.mapInArrow(partial(_read_shards, with_ids=with_ids), schema)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in a new scratch folder, and read back the per-document metadata."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir), folder, tokenizer_file(VOCABULARY_FILE), END_ID
    )
    return read_token_files(spark, folder, with_ids=False)
