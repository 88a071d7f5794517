"""Encode documents to token ids in flat binary files, and read them back.

A folder of token files holds, per part ``NNNNN`` in document order:

* ``NNNNN.bin``: the ids of all its documents, as unsigned integers without
  gaps (16 bits where the vocabulary allows, else 32), little-endian;
* ``NNNNN.idx``: where each document begins in it, and the end, as 64-bit
  integers;
* ``NNNNN.doc``: the documents' ids, as 64-bit integers.

``parts.parquet`` lists the parts with their *base*: the number of ids in all
parts before, a prefix sum of the parts' sizes.  A document's place in the
whole is its part's base plus its own offset, so every part is written without
knowing the others.  Parts can be memory-mapped.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tarmac.llm.tables import small_batches
from tarmac.llm.words import codes_between, text_bytes, totals

NO_ID = -(1 << 63)
KNOWN_PIECES = 1 << 18
CHUNK_BYTES = 1 << 19
BATCH = 2048

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 0x20) >= 0x61) & ((_BYTE | 0x20) <= 0x7A)
_SIGN = np.isin(_BYTE, list(b".,;:!?%$&*#|\n"))
# First bytes of characters that are surely no white space.
_SOLID = ((_BYTE > 0x20) & (_BYTE < 0x7F)) | ((_BYTE >= 0xC3) & (_BYTE <= 0xDF))
_SEEN = (_BYTE > 0x20) & (_BYTE < 0x7F)


def pieces(data: np.ndarray, offsets: np.ndarray, special: re.Pattern[bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of pieces that a byte-level BPE tokenizer encodes apart.

    It never joins a blank to what stands before it, a letter to a sign after
    it, or a single line break to its neighbours.  A cut is made only where the
    bytes around prove such a place, so runs of white space stay whole.  Each
    match of ``special`` within a text is a piece of its own.
    """
    cut = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    cut[1:-1] = _LETTER[before] & _SIGN[after]
    cut[1:-1] |= (after == 0x20) & _SEEN[before]
    cut[1:-2] |= (after[:-1] == 0x20) & _SOLID[after[1:]]
    cut[2:-1] |= (before[1:] == 0x0A) & _SEEN[before[:-1]] & _SOLID[after[1:]]
    cut[offsets] = True
    for match in special.finditer(data.tobytes()) if special else ():
        begin, end = match.span()
        if np.searchsorted(offsets, begin, side="right") == np.searchsorted(offsets, end):
            cut[begin + 1 : end] = False
            cut[[begin, end]] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


class PieceEncoder:
    """A byte-level BPE tokenizer that encodes each piece of text once.

    A special token's string inside a text becomes that token, as the
    tokenizer has it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = sorted((token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[int, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and their numbers."""
        begin, end = pieces(data, offsets, self.special)
        codes, first, which = np.unique(codes_between(data, begin, end), return_index=True, return_inverse=True)
        found = list(map(self.known.get, codes.tolist()))
        new = [k for k, ids in enumerate(found) if ids is None]
        texts = [data[b:e].tobytes().decode() for b, e in zip(begin[first[new]].tolist(), end[first[new]].tolist())]
        for at in range(0, len(new), BATCH):
            for k, own in zip(new[at : at + BATCH], self.tokenizer.encode_batch_fast(texts[at : at + BATCH], add_special_tokens=False)):
                found[k] = np.array(own.ids, self.dtype).tobytes()
        if len(self.known) < KNOWN_PIECES:
            self.known.update(zip(codes[new].tolist(), [found[k] for k in new]))

        # Each piece's ids are copied from where they stand in ``own``.
        own = np.frombuffer(b"".join(found) + np.array([end_id], self.dtype).tobytes(), self.dtype)
        size = np.append(np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize, 1)
        start = np.cumsum(size) - size
        last = np.searchsorted(begin, offsets[1:])
        order = np.insert(which, last, len(found))
        n = size[order]
        ids = own[np.repeat(start[order] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        edges = np.concatenate(([0], last + np.arange(1, len(last) + 1)))
        return ids, totals(n, edges)


@cache
def encoder(path: str) -> PieceEncoder:
    """The process's encoder; a new one for each task would leave memory behind."""
    return PieceEncoder(path)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every document into ``folder`` and return its table of parts.

    Documents stand in ascending ``doc_id`` order, each followed by ``end_id``.
    NULL and empty texts have the end id alone; documents without an id come
    first; rows that repeat an id follow each other, ordered by text.  Other
    columns are not stored.  An empty table gives no part.

    ``folder`` must be new and reachable by every executor; ``tokenizer`` is a
    tokenizer file that every executor has.  A part is written under a name of
    its own and then moved into place, so a task that runs again, or twice at
    once, leaves one whole file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        coder = encoder(tokenizer)
        store, path = _store(folder)
        store.create_dir(path)
        own = f"{path}/{uuid.uuid4().hex}"
        ids, sizes = [], []
        out = None
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            out = out or store.open_output_stream(f"{own}.bin")
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
            i = 0
            while i < len(batch):
                j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, side="right")) - 1)
                tokens, n = coder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], end_id)
                out.write(tokens.tobytes())
                sizes.append(n)
                i = j
        if out is None:
            return
        out.close()
        sizes = np.concatenate(sizes)
        for kind, values in (("idx", np.concatenate(([0], np.cumsum(sizes)))), ("doc", np.concatenate(ids))):
            with store.open_output_stream(f"{own}.{kind}") as file:
                file.write(values.astype("<i8").tobytes())
        for kind in ("bin", "idx", "doc"):
            store.move(f"{own}.{kind}", f"{path}/{part:05d}.{kind}")
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([len(sizes)]), pa.array([int(sizes.sum())]), pa.array([coder.dtype.itemsize], pa.int32())],
            ["part", "n_docs", "n_tokens", "width"])

    spark = docs.sparkSession
    small_batches(spark)
    parts = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, "part INT, n_docs BIGINT, n_tokens BIGINT, width INT").collect())
    parts.sort()
    bases = [0, *accumulate(part["n_tokens"] for part in parts)]
    table = spark.createDataFrame([(*part, base) for part, base in zip(parts, bases)],
                                  "part INT, n_docs BIGINT, n_tokens BIGINT, width INT, base BIGINT")
    table.coalesce(1).write.parquet(f"{folder}/parts.parquet")
    return table


def open_part(folder: str, part: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's ids, document offsets and document ids; memory-mapped where
    the folder is a local or mounted one."""
    store, path = _store(folder)

    def array(kind: str, dtype: str) -> np.ndarray:
        name = f"{path}/{part:05d}.{kind}"
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(name, dtype, "r")
        with store.open_input_file(name) as file:
            return np.frombuffer(file.readall(), dtype)

    return array("bin", f"<u{width}"), array("idx", "<i8"), array("doc", "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as its files have it: ``doc_id``, ``start`` (the number of
    ids before it), ``n_tokens`` with the end id, and ``ids_crc32`` of its ids
    as little-endian unsigned 32-bit integers.  One task reads one part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens, offsets, ids = open_part(folder, part["part"], part["width"])
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, mask=np.asarray(ids) == NO_ID), pa.array(offsets[:-1] + part["base"]),
                    pa.array(np.diff(offsets)), pa.array(sums, pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.schema("part INT, n_docs BIGINT, n_tokens BIGINT, width INT, base BIGINT").parquet(f"{folder}/parts.parquet")
    return (parts.repartition(max(1, parts.count()), "part")
            .mapInArrow(read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"))
