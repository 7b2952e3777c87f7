"""Pack tokenised documents into training sequences of equal length.

Harmonic packing: a piece whose length lies just under ``capacity / k`` belongs
to class k, and k pieces of that class fill a sequence.  Each task fills its own
sequences, so nothing is shuffled and no task waits for another.  A document
may be cut anywhere: what remains after its full sequences is cut so that every
piece nearly fills its share, and the pieces left in unfinished sequences at the
end of a task are joined end to end.  The last tokens of a task form sequences
whose lengths are powers of two and need no padding.

NULL and empty texts hold only the end token; every row is packed, repeated rows too.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import slices

CAPACITY = 1024
END_TOKEN = 0
#: A piece may leave this share of its place in a sequence empty before it is cut.
LOOSE = 0.02

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

#: How byte-level vocabularies split text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts, as ``tokenizers`` gives them, as little-endian 32-bit integers.

    Byte-level vocabularies whose ids follow the order of their merges are run by
    ``tiktoken``, which gives the same ids several times faster.  Other vocabularies, and
    texts that spell out a special token, go through ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.ranks = byte_ranks(parts)
        if self.ranks:
            import tiktoken

            self.fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.ranks and not any(s in text for s in self.special):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def byte_ranks(parts: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, or None unless the vocabulary is byte-level with ids in the order of its merges."""
    model, before = parts["model"], parts.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or parts.get("normalizer") or model.get("type") != "BPE":
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    # Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in parts.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def share(length: int, capacity: int) -> tuple[int, int]:
    """The class of a remainder and how many of its tokens to take: all, or as many as fill the next smaller place."""
    k = capacity // length
    if k * length >= capacity * (1 - LOOSE):
        return k, length
    return k + 1, capacity // (k + 1)


class Packer:
    """Fills sequences of one task; ``rows`` holds the pieces of finished ones."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        """Give ``pieces``, each (doc_id, start, ids, doc_tokens), one sequence in their order."""
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            k, length = (1, self.capacity) if total - start >= self.capacity else share(total - start, self.capacity)
            self.open[k].append((doc, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(self.open[k]) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        """Join what unfinished sequences hold; cut the rest at powers of two."""
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open.clear()
        tokens = sum(len(p[2]) // 4 for p in left)
        room = min(self.capacity, 1 << tokens.bit_length() - 1) if tokens else 0
        current: list[tuple] = []
        used = 0
        for doc, start, ids, total in left:
            while ids:
                part = ids[: 4 * (room - used)]
                current.append((doc, start, part, total))
                used, start, ids = used + len(part) // 4, start + len(part) // 4, ids[len(part) :]
                if used == room:
                    self.close(current)
                    tokens -= room
                    room = min(self.capacity, 1 << tokens.bit_length() - 1) if tokens else 0
                    current, used = [], 0


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its token ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer_file`` is
    read once on the driver; vocabularies are a few megabytes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(definition.value), end_token.to_bytes(4, "little")
        packer = Packer(TaskContext.get().partitionId() << 32, capacity)
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])

        def rows() -> pa.RecordBatch:
            done, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*done), schema)], schema=schema)

        for batch in slices(batches, "text"):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                packer.add(doc, (encoder.encode(text) if text else b"") + end)
            if packer.rows:
                yield rows()
        packer.finish()
        if packer.rows:
            yield rows()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(fill, PIECES)
