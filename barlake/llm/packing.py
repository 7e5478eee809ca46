"""Harmonic packing of tokenised documents into training sequences.

A piece whose length lies in (C / (k + 1), C / k] belongs to class k of a
sequence of C tokens, and k pieces of that class fill a sequence. Every task
fills the sequences of its own documents, so no row is shuffled. Documents
may be cut: whole sequences are cut off first, and a rest that would leave
much room in its class gives up a piece of exactly the next class's size.
What the classes hold when a task ends is joined end to end, so each task
leaves one padded sequence at most beside the small gaps.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tokens import token_ids

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Share of a sequence that may stay empty before a rest is cut further.
ROOM_LEFT = 0.02
BYTES_PER_BATCH = 8 << 20

#: doc_id, first token in the document, ids, tokens of the whole document.
Piece = tuple[int | None, int, np.ndarray, int]

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ARROW_SCHEMA = pa.schema(
    [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (column.split() for column in PIECE_SCHEMA.split(", "))]
)


def cut_lengths(tokens: int, size: int) -> Iterator[int]:
    """Lengths of the pieces a document of so many tokens is cut into."""
    while tokens:
        fit = size // tokens
        if fit and size - fit * tokens <= ROOM_LEFT * size:
            piece = tokens
        else:
            piece = size // (fit + 1)
        yield piece
        tokens -= piece


def harmonic_sequences(documents: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[Piece]]:
    """Full sequences as lists of pieces, then what is left, joined end to end."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for doc_id, ids in documents:
        start = 0
        for length in cut_lengths(len(ids), size):
            per_sequence = size // length
            group = waiting[per_sequence]
            piece = ids[start : start + length].copy()  # a view would keep the whole document in memory
            group.append((doc_id, start, piece, len(ids)))
            start += length
            if len(group) == per_sequence:
                yield waiting.pop(per_sequence)
    last: list[Piece] = []
    room = size
    for doc_id, start, ids, total in (piece for group in waiting.values() for piece in group):
        while len(ids):
            last.append((doc_id, start, ids[:room], total))
            start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
            if not room:
                yield last
                last, room = [], size
    if last:
        yield last


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA, strict=True)], schema=_ARROW_SCHEMA)


def _packer(tokenizer_file: str, size: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4")

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = token_ids(tokenizer_file, text.as_py() or "")
                    yield doc_id.as_py(), np.concatenate([ids.astype("<u4"), end])

        rows: list[tuple] = []
        held = 0
        first = TaskContext.get().partitionId() << 32
        for number, sequence in enumerate(harmonic_sequences(documents(), size)):
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, len(ids), ids.tobytes(), total, first + number, offset))
                offset += len(ids)
            held += 4 * offset
            if held >= BYTES_PER_BATCH:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``size`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. Every document
    ends with ``end_id``; a null or empty text is that id alone. Returns one
    row per piece: doc_id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence. Every id lies in exactly one piece, and a sequence's pieces have
    no gap between them. Repeated rows and null ids are packed like any other.
    """
    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(_packer(tokenizer_file, size, end_id), PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
