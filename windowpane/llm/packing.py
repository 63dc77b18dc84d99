"""Pack documents into training sequences of equal cost with hardly any padding.

Attention costs grow with the square of a document's length, so sequences of
the same length differ in cost.  Documents are taken from the longest to the
shortest, and each goes to the sequence of the lowest cost so far that still
has room for it.  What fits nowhere whole is cut to fill the remaining gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpane.llm.encoding import bound_batches
from windowpane.llm.word_bpe import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, quadratic_cost: float = 1 / 1024,
                   pool_tokens: int = 4_000_000) -> DataFrame:
    """Encode the texts, end each with ``end_id`` and pack all ids into sequences.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``doc_tokens`` (the document's ids,
    the end included), ``sequence_id``, ``offset`` (the piece's place in the
    sequence, without gaps) and ``ids`` (little-endian unsigned 32-bit
    integers).  Every id lies in exactly one piece.  A null or empty text has
    only its end; repeated rows are packed once each; a null doc_id is kept;
    other columns are dropped.

    A piece of n tokens is taken to cost ``n + quadratic_cost * n * n``.
    Each task packs the documents it reads in pools of about ``pool_tokens``,
    so nothing is shuffled and memory is bounded; each pool leaves at most one
    sequence that isn't full.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        end = np.uint32(end_id).tobytes()
        next_sequence = TaskContext.get().partitionId() << 33
        pool, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = encode(text) + end
                pool.append((doc_id, ids))
                size += len(ids) // 4
                if size >= pool_tokens:
                    yield from _pack_pool(pool, next_sequence, sequence_tokens, quadratic_cost)
                    next_sequence += -(-size // sequence_tokens)
                    pool, size = [], 0
        if pool:
            yield from _pack_pool(pool, next_sequence, sequence_tokens, quadratic_cost)

    bound_batches(docs.sparkSession)
    # As strings, since pandas would turn integers beside a null into floats.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(pack, PIECES)


def _pack_pool(pool: list[tuple[str | None, bytes]], first_sequence: int, room: int, quadratic: float,
               rows_a_batch: int = 5_000) -> Iterator[pd.DataFrame]:
    lengths = np.array([len(ids) // 4 for _, ids in pool])
    rows = assign_pieces(lengths, room, quadratic)
    for at in range(0, len(rows), rows_a_batch):
        part = rows[at:at + rows_a_batch]
        yield pd.DataFrame({
            "doc_id": pd.array([None if pool[doc][0] is None else int(pool[doc][0]) for doc, *_ in part], "Int64"),
            "start": [start for _, start, *_ in part],
            "length": [length for _, _, length, *_ in part],
            "doc_tokens": [int(lengths[doc]) for doc, *_ in part],
            "sequence_id": [first_sequence + sequence for *_, sequence, _ in part],
            "offset": [offset for *_, offset in part],
            "ids": [pool[doc][1][4 * start:4 * (start + length)] for doc, start, length, *_ in part]})


def assign_pieces(lengths: np.ndarray, room: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece, for document lengths.

    Uses as few sequences as the total length allows.  Sequences full of one
    document come first; the rest share the remaining ones.
    """
    pieces, rests, sequence = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        full = length // room
        for k in range(full):
            pieces.append((doc, k * room, room, sequence, 0))
            sequence += 1
        if length % room:
            rests.append((length % room, doc, full * room))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))

    total = sum(length for length, *_ in rests)
    count = -(-total // room)
    free = np.full(count, room)
    if total % room:
        free[-1] = total % room  # only the last sequence stays short, and it ends without gaps
    cost, filled = np.zeros(count), np.zeros(count, dtype=np.int64)

    def put(doc: int, start: int, length: int, to: int) -> None:
        pieces.append((doc, start, length, sequence + to, int(filled[to])))
        filled[to] += length
        free[to] -= length
        cost[to] += length + quadratic * length * length

    left_over = []
    for length, doc, start in rests:
        to = int(np.where(free >= length, cost, np.inf).argmin())
        if free[to] >= length:
            put(doc, start, length, to)
        else:
            left_over.append((length, doc, start))
    for length, doc, start in left_over:
        while length:
            to = int(free.argmax())  # the widest gap, for the fewest cuts
            part = min(length, int(free[to]))
            put(doc, start, part, to)
            start, length = start + part, length - part
    return pieces
