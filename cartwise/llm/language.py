"""Language identification by piece unigrams, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
from left to right: what reaches a position times the probability of each piece
that starts there.  Texts are the product of their words.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
CACHED_WORDS = 250_000
CHUNK = 20_000
#: Characters that are split into words at once.
SLICE = 2_000_000
RESCALED = 16
#: Bytes that stand in words: ASCII letters and all of longer UTF-8 characters.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(TO_WORDS).split()


@lru_cache(maxsize=1)
def vocabulary_pieces(ranks: bytes) -> Pieces:
    """One trie for each Python process, which serves many tasks."""
    return Pieces(ranks)


class Pieces:
    """Trie of the vocabulary's pieces that can occur in a word, and of all single bytes.

    A word is read with a leading space, as the vocabulary writes word starts.
    """

    def __init__(self, ranks: bytes):
        pieces = {bytes([b]) for b in {32, *TO_WORDS}}
        for line in ranks.splitlines():
            piece = base64.b64decode(line.split()[0])
            if piece and not piece[1:].translate(TO_WORDS).count(b" ") and piece == piece.lower():
                pieces.add(piece if piece[0] == 32 else piece.translate(TO_WORDS))
        self.column = np.zeros(256, np.int32)
        self.column[sorted({b for piece in pieces for b in piece})] = np.arange(len({b for p in pieces for b in p}))
        children: list[dict[int, int]] = [{}]
        self.ends: list[int] = []
        for piece in sorted(pieces):
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            self.ends.append(node)
        self.children = np.zeros((len(children), self.column.max() + 1), np.int32)
        for node, below in enumerate(children):
            for b, child in below.items():
                self.children[node, self.column[b]] = child
        self.longest = max(map(len, pieces))

    def walk(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each start and length: the words that have a trie node there, and the nodes.

        ``words`` must be in decreasing order of length.
        """
        lengths = np.array([len(word) + 1 for word in words])
        text = np.zeros((len(words), lengths[0]), np.int32)
        text[np.arange(lengths[0]) < lengths[:, None]] = self.column[
            np.frombuffer(b"".join(b" " + word for word in words), np.uint8)]
        for start in range(lengths[0]):
            rows, nodes = np.arange(np.searchsorted(-lengths, -start, "left")), 0
            for length in range(1, min(self.longest, lengths[0] - start) + 1):
                rows = rows[:np.searchsorted(rows, np.searchsorted(-lengths, -(start + length), "right"))]
                nodes = nodes[:len(rows)] if length > 1 else 0
                nodes = self.children[nodes, text[rows, start + length - 1]]
                there = nodes > 0
                rows, nodes = rows[there], nodes[there]
                if not len(rows):
                    break
                yield start, length, rows, nodes


def _chunks(words: list[bytes]) -> Iterator[list[bytes]]:
    """Words in decreasing order of length, in groups whose letters fit in memory."""
    words = sorted(words, key=len, reverse=True)
    at = 0
    while at < len(words):
        size = max(1, min(CHUNK, 64 * CHUNK // (len(words[at]) + 1)))
        yield words[at:at + size]
        at += size


def count_pieces(pieces: Pieces, words: Counter) -> np.ndarray:
    """How often each trie node occurs in the counted words."""
    counts = np.zeros(len(pieces.children))
    for chunk in _chunks(list(words)):
        weights = np.array([words[word] for word in chunk], float)
        for _, _, rows, nodes in pieces.walk(chunk):
            counts += np.bincount(nodes, weights[rows], len(counts))
    return counts


def score_words(pieces: Pieces, chances: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Log probability of each word (of one chunk) in each language.

    ``chances``: node by language, 0 where no piece ends.  ``reached`` holds what
    has arrived at the current position and the next ones, in turn; it is scaled
    to 1 now and then, so long words don't underflow.
    """
    lengths = np.array([len(word) + 1 for word in words])
    slots = pieces.longest + 1
    reached = np.zeros((slots, len(words), chances.shape[1]))
    reached[0], total, at = 1.0, np.zeros((len(words), chances.shape[1])), 0

    def go_on() -> None:
        """Leave position ``at - 1``; words that end at ``at`` get their total."""
        reached[(at - 1) % slots] = 0
        longer, there = np.searchsorted(-lengths, [-at, 1 - at])
        here = reached[at % slots]
        total[longer:there] += np.log(here[longer:there])
        if at % RESCALED == 0 and longer:
            scale = here[:longer].copy()
            total[:longer] += np.log(scale)
            reached[:, :longer] /= scale

    for start, length, rows, nodes in pieces.walk(words):
        while at < start:
            at += 1
            go_on()
        reached[(start + length) % slots, rows] += reached[start % slots, rows] * chances[nodes]
    while at < lengths[0]:
        at += 1
        go_on()
    return total


class LanguageModel:
    """Scores texts in every learned language."""

    def __init__(self, ranks: bytes, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        """``counts``: piece by language, in the order of ``Pieces.ends``."""
        self.pieces, self.languages = vocabulary_pieces(ranks), languages
        self.chances = np.zeros((len(self.pieces.children), len(languages)))
        self.chances[self.pieces.ends] = (counts + 0.5) / (counts + 0.5).sum(axis=0)
        self.prior = np.log(documents / documents.sum())
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def learn_words(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, self.scores, new = {}, self.scores[:0], list(words)
        blocks = [self.scores]
        for chunk in _chunks(new):
            self.known.update(zip(chunk, range(len(self.known), len(self.known) + len(chunk))))
            blocks.append(score_words(self.pieces, self.chances, chunk))
        self.scores = np.concatenate(blocks)

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """Text by language: the probability of each language given the text."""
        slices = np.cumsum([len(text) for text in texts]) // SLICE
        edges = [0, *np.flatnonzero(np.diff(slices)) + 1, len(texts)]
        return np.concatenate([self.slice_posteriors(texts[start:end]) for start, end in zip(edges, edges[1:])])

    def slice_posteriors(self, texts: list[str]) -> np.ndarray:
        words = [words_of(text) for text in texts]
        self.learn_words(set().union(*words))
        sums = np.array([self.prior + self.scores[np.fromiter(map(self.known.__getitem__, own), int, len(own))].sum(axis=0)
                         for own in words])
        sums = np.exp(sums - sums.max(axis=1, keepdims=True))
        return sums / sums.sum(axis=1, keepdims=True)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def learn_languages(labelled: DataFrame, ranks: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Count the vocabulary's pieces in the texts of each language.

    ``labelled`` has ``text`` and ``lang``.  Each task counts words first and sends
    one row of counts per language, so the size of what is gathered depends on the
    vocabulary and the number of languages, not on the texts.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = vocabulary_pieces(ranks)
        words: dict[str, Counter] = {}
        totals: dict[str, np.ndarray] = {}
        documents: Counter = Counter()

        def settle(lang: str) -> None:
            totals[lang] = totals.get(lang, 0) + count_pieces(pieces, words.pop(lang))[pieces.ends]

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words.setdefault(lang, Counter()).update(words_of(text))
                documents[lang] += 1
                if len(words[lang]) > CACHED_WORDS // 3:
                    settle(lang)
        for lang in list(words):
            settle(lang)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "piece": np.append(used, -1),
                                "n": np.append(total[used], documents[lang])})

    counted = (labelled.select("lang", "text").mapInPandas(count, "lang string, piece long, n double")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    column = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int)
    counts = np.zeros((len(vocabulary_pieces(ranks).ends) + 1, len(languages)))
    counts[counted["piece"].to_numpy(dtype=int), column] = counted["n"]
    return languages, counts[:-1], counts[-1]


def predict_languages(docs: DataFrame, labelled: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language, 0 to 1) to ``docs``.

    Only ``text`` is read for a prediction; ``labelled`` (``text``, ``lang``) is what
    to learn from.  Null labels and texts are not learned.  A text that is null or
    has no letter gets ``und`` and score 0, and so does every text if nothing was
    learned.  Equal scores go to the first language in alphabetical order.  Columns
    of ``docs`` with the names of the results are replaced.
    """
    ranks = read_bytes(vocabulary_file)
    languages, counts, documents = learn_languages(labelled.where("lang is not null and text is not null"), ranks)
    docs = docs.drop("lang_pred", "score")
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    predicted = _predictor(ranks, languages, counts, documents)(
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return (docs.withColumn("_language", predicted)
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))


def _predictor(ranks: bytes, languages: list[str], counts: np.ndarray, documents: np.ndarray):
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(ranks, languages, counts, documents)
        for texts in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
            if (written := texts.notna()).any():
                chances = model.posteriors(texts[written].tolist())
                out.loc[written, "lang"] = [languages[i] for i in chances.argmax(axis=1)]
                out.loc[written, "score"] = chances.max(axis=1)
            yield out

    return predict


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, picks a fold."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
