"""Pack tokenised documents into training sequences of several lengths.

Every document, or what is left of it after full long windows, is routed to the
smallest window size that holds it. A window starts with the longest piece of
its tier; its gap is filled with the longest pieces that fit, from shorter
tiers too, and closed by cutting one piece. Windows are so full to the last
token, but for one at the end of each million tokens of a task. They are then dealt to step groups
of equal token counts, long and short ones mixed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from affinity.llm.words import slices

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
#: Tokens that wait in a task to be packed together.
POOL_TOKENS = 1_000_000


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` with its added tokens, which a text may hold.

    Vocabularies write bytes without a visible character as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_tokenizer(tokenizer_json: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)


def token_ids(text: str, tokenizer_json: str) -> np.ndarray:
    """The ids of ``text``; runs of blanks or line breaks may have any length.

    The faster of two encoders gives up on very long runs; the other gives the same ids.
    """
    try:
        return byte_level_encoding(tokenizer_json).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)


Piece = tuple[int, int, int]  # document, start, length


def pack(lengths: list[int], windows: tuple[int, ...]) -> Iterator[list[Piece]]:
    """Sequences of pieces; each is as long as one of ``windows`` (ascending), but for the last."""
    longest = windows[-1]
    stock: dict[int, list[Piece]] = defaultdict(list)
    lengths_in_stock = 0  # bit n: a piece of n tokens is there

    def put(piece: Piece) -> None:
        nonlocal lengths_in_stock
        stock[piece[2]].append(piece)
        lengths_in_stock |= 1 << piece[2]

    def take(most: int) -> Piece | None:
        nonlocal lengths_in_stock
        n = (lengths_in_stock & ((2 << most) - 1)).bit_length() - 1
        if n < 0:
            return None
        piece = stock[n].pop()
        if not stock[n]:
            lengths_in_stock &= ~(1 << n)
        return piece

    for doc, length in enumerate(lengths):
        whole = length // longest * longest
        for start in range(0, whole, longest):
            yield [(doc, start, longest)]
        if length > whole:
            put((doc, whole, length - whole))
    while first := take(longest):
        sequence, gap = [first], next(w for w in windows if w >= first[2]) - first[2]
        while gap and (piece := take(gap) or take(longest)):
            doc, start, length = piece
            if length > gap:
                put((doc, start + gap, length - gap))
            sequence.append((doc, start, min(length, gap)))
            gap -= min(length, gap)
        yield sequence


def balance(sizes: list[int], step_tokens: int) -> list[int]:
    """A step group for each sequence: from long to short, dealt back and forth over the groups."""
    groups = max(1, -(-sum(sizes) // step_tokens))
    out = [0] * len(sizes)
    for place, i in enumerate(sorted(range(len(sizes)), key=lambda i: -sizes[i])):
        turn, at = divmod(place, groups)
        out[i] = at if turn % 2 == 0 else groups - 1 - at
    return out


FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    windows: tuple[int, ...] = (256, 512, 1024),
    step_tokens: int = 1 << 18,
) -> DataFrame:
    """One row for each piece of each row of ``docs`` (doc_id, text), every token in exactly one.

    A document is its tokens and an end token (0). ``ids`` are the piece's
    tokens as little-endian 32-bit numbers, ``start`` its place in the
    document, ``offset`` its place in the sequence; a sequence is padded to
    ``window`` tokens if its pieces are shorter. Sequences and step groups are
    made within a task and numbered apart from those of other tasks. A null
    text counts as empty: one end token. Null and repeated ids are packed row
    by row; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(FIELDS).fields])
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, tokens, waiting = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids += part.column("doc_id").to_pylist()
                for text in part.column("text").to_pylist():
                    tokens.append(np.append(token_ids(text or "", vocabulary.value), np.uint32(END)).astype("<u4"))
                    waiting += len(tokens[-1])
                if waiting >= POOL_TOKENS:
                    rows, number = _rows(ids, tokens, windows, step_tokens, number)
                    yield from rows
                    ids, tokens, waiting = [], [], 0
        if ids:
            yield from _rows(ids, tokens, windows, step_tokens, number)[0]

    names = [f.name for f in schema]

    def _rows(ids, tokens, windows, step_tokens, number):
        sequences = list(pack([len(t) for t in tokens], windows))
        sizes = [sum(p[2] for p in s) for s in sequences]
        steps = balance(sizes, step_tokens)
        rows = []
        for i, (sequence, size, step) in enumerate(zip(sequences, sizes, steps)):
            offset, window = 0, next(w for w in windows if w >= size)
            for doc, start, length in sequence:
                own = tokens[doc][start : start + length].tobytes()
                rows.append((ids[doc], start, length, own, len(tokens[doc]), number + i, offset, window, number + step))
                offset += length
        types = [pa.array(ids).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
        table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        return table.to_batches(max_chunksize=10_000), number + len(sequences)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
