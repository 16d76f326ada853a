"""Hierarchical packing of tokenised documents into training sequences of several lengths.

Each document fills as many full sequences of the longest length as it can. Its
rest is routed to the shortest sequence length that holds it. A sequence is
opened by the largest rest of its length; the gap behind it is filled with the
largest rests of any shorter length that fit, and at last with a piece cut off a
rest, so that sequences are exactly full. Sequences of one length form steps
that all hold the same number of tokens, so no training step waits for another.

Every Spark partition packs its own documents as they stream through: no token
is shuffled, and only the last sequence of a partition can need padding.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.tokens import text_encoder

LENGTHS = (512, 1024, 2048)
STEP_TOKENS = 65_536
# Tokens that wait to be packed before a partition lets sequences go.
_WINDOW = 1_000_000


class Packer:
    """Packs documents' tokens; ``take`` adds a document, ``full`` and ``rest`` return pieces.

    A piece is (id, start, tokens, document length, sequence, offset, context length, step).
    """

    def __init__(self, first_sequence: int, lengths: tuple[int, ...] = LENGTHS, step_tokens: int = STEP_TOKENS):
        self._lengths, self._step_tokens = sorted(lengths), step_tokens
        self._next, self._first = first_sequence, first_sequence
        self._steps = dict.fromkeys(self._lengths, (0, 0))  # step and how many sequences it has
        self._next_step = first_sequence
        self._rests: list[tuple[int, int, tuple]] = []  # length, order of arrival, (id, start, tokens, doc length)
        self._arrived = self.waiting = 0
        self._out: list[tuple] = []

    def _keep(self, doc, start: int, tokens: np.ndarray, total: int) -> None:
        insort(self._rests, (len(tokens), self._arrived, (doc, start, tokens, total)))
        self._arrived += 1
        self.waiting += len(tokens)

    def _pop(self, at: int) -> tuple:
        length, _, piece = self._rests.pop(at)
        self.waiting -= length
        return piece

    def _emit(self, pieces: list[tuple], context: int) -> None:
        step, held = self._steps[context]
        if held == 0:
            step, self._next_step = self._next_step, self._next_step + 1
        offset = 0
        for doc, start, tokens, total in pieces:
            self._out.append((doc, start, tokens, total, self._next, offset, context, step))
            offset += len(tokens)
        self._steps[context] = (step, (held + 1) % max(1, self._step_tokens // context))
        self._next += 1

    def take(self, doc, tokens: np.ndarray) -> None:
        longest, total = self._lengths[-1], len(tokens)
        whole = total - total % longest
        for start in range(0, whole, longest):
            self._emit([(doc, start, tokens[start : start + longest], total)], longest)
        if whole < total:
            self._keep(doc, whole, tokens[whole:], total)

    def _context(self, length: int) -> int:
        return next(t for t in self._lengths if t >= length)

    def full(self) -> list[tuple]:
        """The pieces of all sequences that can be filled to the last token."""
        while self._rests and self.waiting >= (context := self._context(self._rests[-1][0])):
            pieces = [self._pop(-1)]
            gap = context - len(pieces[0][2])
            while gap:
                at = bisect_right(self._rests, (gap, self._arrived)) - 1
                if at >= 0:
                    pieces.append(self._pop(at))
                else:
                    doc, start, tokens, total = self._pop(0)
                    pieces.append((doc, start, tokens[:gap], total))
                    self._keep(doc, start + gap, tokens[gap:], total)
                gap -= len(pieces[-1][2])
            self._emit(pieces, context)
        out, self._out = self._out, []
        return out

    def rest(self) -> list[tuple]:
        """The pieces of the last sequence, which may need padding."""
        if self._rests:
            self._emit([self._pop(-1) for _ in range(len(self._rests))], self._lengths[-1])
        out, self._out = self._out, []
        return out


def pack_documents(
    documents: DataFrame, tokenizer_file: str, *, id_column: str = "doc_id", text_column: str = "text", end_token: int = 1
) -> DataFrame:
    """One row per piece: id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset, context_length and step_id.

    A document's tokens are those of its text and ``end_token``; a null text counts
    as empty and so has one token. Every token lies in exactly one piece, and the
    pieces of a sequence follow each other from offset 0 without a gap. Repeated
    rows are packed as often as they occur; ids may be null. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def table(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        doc, start, tokens, total, sequence, offset, context, step = zip(*pieces)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc, id_type), pa.array(start, pa.int64()), pa.array([len(t) for t in tokens], pa.int64()),
                pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()),
                pa.array(offset, pa.int64()), pa.array(context, pa.int32()), pa.array(step, pa.int64()),
            ],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context_length", "step_id"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        packer = Packer(TaskContext.get().partitionId() << 36)
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.take(doc.as_py(), encoder.encode(text.as_py(), end_token))
                if packer.waiting > _WINDOW and (pieces := packer.full()):
                    yield table(pieces, id_type)
            if pieces := packer.full():
                yield table(pieces, id_type)
        if pieces := packer.rest():
            yield table(pieces, id_type)

    packed = rows.mapInArrow(
        pack,
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context_length int, step_id long",
    )
    return packed.withColumnRenamed("id", id_column)
