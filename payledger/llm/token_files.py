"""Token ids of a corpus in bit-packed files with random access.

The files are Parquet rows, so any store that Spark can write will do.  A row
is a block: whole documents whose ids lie one after another, each in the
fewest bits that hold the vocabulary.  ``shard`` and ``first`` (ids before the
block in its shard) order the blocks; ``doc_ids`` and ``ends`` (ids up to each
document's end) say where documents lie.  As every id takes the same number of
bits, any span of a block is cut out and unpacked at once, without reading what
stands before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.shared import hash_buckets, table
from payledger.llm.words import batch_rows
from payledger.session import run_dir

BLOCKS = "shard int, first long, n_ids long, bits int, doc_ids array<long>, ends array<long>, data binary"
BLOCK_BYTES = 1 << 19
PORTION_BYTES = 1 << 24
KNOWN_CHUNKS = 1_000_000
END_ID = 2
SPACE = "Ġ"  # how byte-level vocabularies write a space
JOINED = 100  # words in one text for the tokenizer, and texts in one call

_WHITE = r"\s\x0B\x1C-\x1F\x{85}\p{Z}"
# A space and a word after it: in a row, only their first ids start with a space.
_WORD = f"^ [^{_WHITE}](?:[^ ]*[^{_WHITE}])?$"


def id_bits(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, most significant bit first."""
    size = -(-bits // 8)
    wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - size :]
    return wide.tobytes() if bits % 8 == 0 else np.packbits(np.unpackbits(wide, axis=1)[:, 8 * size - bits :]).tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a packed block."""
    size, low, high = -(-bits // 8), start * bits // 8, -(-stop * bits // 8)
    packed = np.frombuffer(data, np.uint8, high - low, low)
    if bits % 8:
        skip, wide = start * bits - low * 8, np.zeros((stop - start, 8 * size), np.uint8)
        wide[:, 8 * size - bits :] = np.unpackbits(packed)[skip : skip + (stop - start) * bits].reshape(-1, bits)
        packed = np.packbits(wide, axis=1)
    full = np.zeros((stop - start, 4), np.uint8)
    full[:, 4 - size :] = packed.reshape(-1, size)
    return full.view(">u4").ravel().astype(np.uint32)


def text_chunks(texts: pa.Array) -> pa.ListArray:
    """Every text cut before the spaces that follow a character other than white space.

    The tokenizer's own split pattern always cuts there, so the ids of the
    chunks in a row are those of the text.
    """
    parts = pc.split_pattern(texts, " ")
    words, cuts = parts.flatten(), parts.offsets.to_numpy()
    first = np.zeros(len(words), bool)
    first[cuts[:-1]] = True
    chunks = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), words, "")
    sizes = pc.binary_length(words).to_numpy()
    solid = (sizes > 0) & (pc.binary_length(pc.utf8_rtrim_whitespace(words)).to_numpy() == sizes)
    first[1:] |= solid[:-1]
    starts = np.flatnonzero(first)
    if len(starts) < len(words):
        chunks = pc.binary_join(_lists(np.append(starts, len(words)), chunks), "")
    return _lists(np.searchsorted(starts, cuts), chunks)


def _lists(cuts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


class TextEncoder:
    """Ids of many texts at once; the tokenizer sees each of their chunks once.

    The ids of the ``KNOWN_CHUNKS`` chunks used last stay for the next texts.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.size = tokenizer, tokenizer.get_vocab_size()
        self.leads = np.array([(tokenizer.id_to_token(i) or "").startswith(SPACE) for i in range(self.size)])
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def _each(self, texts: pa.Array) -> pa.ListArray:
        some = (texts[i : i + JOINED].to_pylist() for i in range(0, len(texts), JOINED))
        return pa.array([x.ids for part in some for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)], pa.list_(pa.uint32()))

    def _chunks(self, chunks: pa.Array) -> pa.ListArray:
        plain = pc.match_substring_regex(chunks, _WORD)
        words = chunks.filter(plain)
        rows = _lists(np.append(np.arange(0, len(words), JOINED), len(words)), words)
        ids = self._each(pc.binary_join(rows, "")).flatten()
        starts = np.flatnonzero(self.leads[ids.to_numpy()])
        if len(starts) != len(words):
            raise ValueError("the tokenizer joins words across spaces")
        both = pa.concat_arrays([_lists(np.append(starts, len(ids)), ids), self._each(chunks.filter(pc.invert(plain)))])
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return both.take(pa.array(np.argsort(order)))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and how many there are up to each text's end."""
        chunks = text_chunks(texts)
        coded = chunks.flatten().dictionary_encode()
        rows = pc.index_in(coded.dictionary, value_set=self.known)
        unseen = coded.dictionary.filter(rows.is_null())
        known, ids = pa.concat_arrays([self.known, unseen]), pa.concat_arrays([self.known_ids, self._chunks(unseen)])
        new = rows.is_null().to_numpy(zero_copy_only=False)
        rows = np.where(new, len(self.known) + np.cumsum(new) - 1, pc.fill_null(rows, 0).to_numpy())
        found = ids.take(pa.array(rows[coded.indices.to_numpy()]))
        older = np.ones(len(known), bool)
        older[rows] = False
        last = pa.array(np.concatenate([rows, np.flatnonzero(older)])[:KNOWN_CHUNKS])
        self.known, self.known_ids = known.take(last), ids.take(last)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[chunks.offsets.to_numpy()[1:]].astype(np.int64)


@cache
def _encoder(path: str) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
    from tokenizers import Tokenizer

    return TextEncoder(Tokenizer.from_file(path))


def _edges(texts: pa.Array, size: int) -> list[int]:
    """Rows that cut ``texts`` into stretches of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 16)
    return [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """``doc_id`` and ``text`` of some ``PORTION_BYTES`` at a time, so that words recur."""
    held, size = [], 0
    for batch in batches:
        batch = pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.fill_null(batch.column("text"), "")], names=["doc_id", "text"])
        edges = _edges(batch.column("text"), PORTION_BYTES)
        for a, b in zip(edges, edges[1:]):
            rows = batch.slice(a, b - a)
            if held and size + rows.nbytes > PORTION_BYTES * 5 // 4:
                yield tuple(pa.concat_batches(held).columns)
                held, size = [], 0
            held.append(rows)
            size += rows.nbytes
    if size:
        yield tuple(pa.concat_batches(held).columns)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ``doc_id`` order.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library.  A null
    text is empty and so has the end id alone; a null ``doc_id`` comes first;
    rows that repeat an id follow each other.  Returns the blocks as read back.
    """
    spark = docs.sparkSession

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        bits = id_bits(max(encoder.size, end_id + 1))
        shard, first = TaskContext.get().partitionId(), 0
        for doc_ids, texts in _portions(batches):
            ids, ends = encoder.ids(texts)
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            edges, start = _edges(texts, BLOCK_BYTES), 0
            for a, b in zip(edges, edges[1:]):
                stop = int(ends[b - 1])
                row = [shard, first, stop - start, bits, doc_ids[a:b].to_pylist(), (ends[a:b] - start).tolist(), pack(ids[start:stop], bits)]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _ARROW.types)], schema=_ARROW)
                first += stop - start
                start = stop

    ordered = docs.select("doc_id", "text").repartitionByRange(hash_buckets(docs), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)
    return read_token_files(spark, path)


_ARROW = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: the ids of the whole corpus before each."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    # One row per written partition, however many documents it holds.
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("first")).drop("shard_start")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start, bits, doc_ids, ends, data in batch_rows(batch, "start", "bits", "doc_ids", "ends", "data"):
            ids = unpack(data, bits, 0, ends[-1])
            yield start, doc_ids, [0, *ends], ids


def document_ids(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files."""

    def rows(batches):
        for start, doc_ids, cuts, ids in _documents(batches):
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([start + x for x in cuts[:-1]], pa.int64()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))),
            ], names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(rows, "doc_id long, start long, ids array<int>")


def document_checksums(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""

    def rows(batches):
        for start, doc_ids, cuts, ids in _documents(batches):
            plain = memoryview(ids.astype("<u4").tobytes())
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([start + a for a, _ in spans], pa.int64()),
                pa.array([b - a for a, b in spans], pa.int64()), pa.array([zlib.crc32(plain[4 * a : 4 * b]) for a, b in spans], pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and check them as read back.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return document_checksums(write_token_files(table(spark, folder, "documents"), run_dir(spark, "token-files"), tokenizer))
