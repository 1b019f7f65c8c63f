"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full windows first.  What is left
of each document is packed by best-fit decreasing: the longest piece first,
each into the open sequence with the least room that still holds it.  A segment
tree over the remaining room finds that sequence in ``log2(window)`` steps.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0
CACHED_WORDS = 1_000_000
#: How byte-level vocabularies of this family split text before merging bytes, and their one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class WordIds(dict):
    """Ids of each word as it stands after a space, found when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte_level", pat_str=SPLIT, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``."""
        ids = (self.encoding.encode(text, allowed_special="all") if SPECIAL in text
               else self.encoding.encode_ordinary(text))
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise LookupError("white space in a row")
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = ids = self.ids(f" {word}")
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        No token reaches across the start of a space that a word follows, so words
        are looked up one by one.  Texts with other white space in a row are
        tokenised whole.
        """
        first, *rest = text.split(" ")
        try:
            return b"".join([self.ids(first), *map(self.__getitem__, rest)])
        except LookupError:
            return self.ids(text)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> WordIds:
    """One for each Python worker, which serves many tasks."""
    return WordIds(ranks)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``window`` ids (``doc_id`` as text)."""
    with open(tokenizer_file, "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(ranks)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = tokenizer.encode(text) + end
                total = len(ids) // 4
                pieces += [(doc_id, start, min(window, total - start),
                            zlib.crc32(ids[4 * start:4 * (start + window)]), total)
                           for start in range(0, total, window)]
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kept = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return kept.mapInPandas(cut, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long")


class RoomTree:
    """Segment tree that counts the open sequences by their remaining room."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """Least room of at least ``length``, or None."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must be decreasing."""
    tree, opened = RoomTree(window), [[] for _ in range(window + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        room = tree.tightest(length)
        if room is None:
            room, number = window, used
            used += 1
        else:
            number = opened[room].pop()
            tree.add(room, -1)
        sequence[i], offset[i] = number, window - room
        if room > length:
            opened[room - length].append(number)
            tree.add(room - length, 1)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of ``window`` ids.

    ``tokenizer_file`` lists a byte-level vocabulary as base64 tokens with ranks.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.

    A document is its token ids and one closing id 0, so a null or empty text is
    one id.  Repeated rows and null or repeated ids are packed like any others.
    Other columns are ignored.  An empty table gives an empty result.

    Pieces are spread evenly over tasks, whatever their documents, and each task
    packs its own share; only its last few sequences stay partly empty.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = [batch for batch in batches if len(batch)]
        if not pieces:
            return
        pieces = pd.concat(pieces, ignore_index=True).sort_values(
            ["length", "spread"], ascending=[False, True], ignore_index=True)
        sequence, offset = best_fit(pieces["length"].to_numpy(), window)
        pieces["sequence_id"] = (TaskContext.get().partitionId() << 40) + sequence
        pieces["offset"] = offset
        yield pieces.drop(columns="spread")

    pieces = cut_documents(docs, tokenizer_file, window).withColumn("spread", F.monotonically_increasing_id())
    return (pieces.repartition("spread")
            .mapInPandas(pack, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
                               "sequence_id long, offset long")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))
