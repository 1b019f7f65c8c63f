"""Score texts with a probabilistic suffix tree over bytes.

Texts are their words in lower case (A-Z), with one space between them and a newline
at the end.  A context is a run of up to ``DEPTH`` bytes.  It enters the tree if what
follows it differs enough from what follows the longest shorter context that is in
the tree.  Each byte of a text is predicted from the longest context in the tree that
precedes it.

The tree grows with the corpus, so tasks hold only its frequent part: contexts that
make up ``RAREST`` of all positions, at most ``1 / RAREST`` of each length.  What follows
the others is looked up in a table, which has the same chances as a tree held whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import word_hashes

DEPTH = 5
#: Contexts more frequent than this are held in each task.
RAREST = 2e-5
#: So are this many runs after other contexts, the most frequent ones.
HELD_RUNS = 500_000
#: Groups in which the chances of all runs are worked out.
GROUPS = 256
#: Least gain, in nats over all its occurrences, for which a context is retained.
GAIN = 5.0
#: Weight of the shorter context's distribution, in occurrences.
PRIOR = 3.0
#: Words more frequent than this are looked up in each task; there are at most a million.
FREQUENT = 1e-6
END = b"\n"
PIECE = 512
BLOCK_BYTES = 2_000_000


def symbols_of(text: bytes) -> bytes:
    """A text as the tree reads it, after the newlines that stand for its start."""
    return END * DEPTH + b" ".join(text.lower().split()) + END


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``BLOCK_BYTES`` together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def grams_at(data: bytes) -> np.ndarray:
    """For each place in ``data``, the ``DEPTH + 1`` bytes from there on as one number."""
    grams = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)) >> np.uint64(64 - 8 * (DEPTH + 1))
    return grams.astype(np.int64)


def count_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``DEPTH`` context bytes and the next byte, as one number, and how often it occurs."""
    read = [symbols_of(text) for text in texts]
    sizes = np.array([len(r) for r in read])
    grams = grams_at(b"".join(read))
    starts = np.cumsum(sizes) - sizes
    inside = np.arange(len(grams)) - np.repeat(starts, sizes) < np.repeat(sizes - DEPTH, sizes)
    return np.unique(grams[inside], return_counts=True)


def chances_after(runs: np.ndarray, n: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Log chance of the last byte of each run, by all runs of one length with the same contexts.

    ``runs`` are distinct and sorted, ``n`` is how often each occurs, and ``given`` is its
    log chance by the shorter context, which stays if the context isn't retained.
    """
    _, context = np.unique(runs >> 8, return_inverse=True)
    own = np.log((n + PRIOR * np.exp(given)) / (np.bincount(context, n)[context] + PRIOR))
    return np.where(np.bincount(context, n * (own - given))[context] >= GAIN, own, given)


class SuffixTree:
    """The tree's frequent part as an automaton: a state for each context that is frequent enough.

    Frequent contexts include all parts of frequent contexts, so the longest one
    that ends at a byte follows from the one before it.  ``chances`` of a state come
    from the longest retained context that it ends with.
    """

    def __init__(self, counts: pd.DataFrame):
        """``counts``: ``depth``, ``context``, ``symbol`` and ``n``; depth 0 holds every symbol seen."""
        seen = np.unique(counts["symbol"].to_numpy(int))
        self.column = np.full(256, len(seen), np.int32)  # the last column is for bytes never seen
        self.column[seen] = np.arange(len(seen))
        width, following, chances, before = len(seen) + 1, [], [], None
        contexts = [np.sort(counts.loc[counts["depth"] == d, "context"].unique()) for d in range(DEPTH + 1)]
        first = np.cumsum([0, *map(len, contexts)])
        self.longest, self.first_longest = contexts[DEPTH].astype(np.int64), first[DEPTH]
        for depth, known in enumerate(contexts):
            rows = counts[counts["depth"] == depth]
            n = np.zeros((len(known), width))
            n[np.searchsorted(known, rows["context"]), self.column[rows["symbol"].to_numpy(int)]] = rows["n"]
            total = n.sum(axis=1, keepdims=True)
            if depth == 0:
                now = np.log((n + 1) / (total + 256)) if len(known) else np.full((1, width), -np.log(256))
                shorter = None
            else:
                shorter = np.searchsorted(contexts[depth - 1], known & ((1 << 8 * (depth - 1)) - 1))
                given = before[shorter]
                own = np.log((n + PRIOR * np.exp(given)) / (total + PRIOR))
                gain = (n * (own - given)).sum(axis=1, keepdims=True)
                now = np.where(gain >= GAIN, own, given)
            longer = (known[:, None] << 8 | seen) & ((1 << 8 * DEPTH) - 1)
            target = min(depth + 1, DEPTH)
            place = np.searchsorted(contexts[target], longer)
            there = np.zeros(longer.shape, bool) if not len(contexts[target]) else (
                contexts[target][np.minimum(place, len(contexts[target]) - 1)] == longer)
            fallback = np.zeros((max(1, len(known)), width), np.int32) if shorter is None else following[-1][shorter]
            fallback[:len(known), :-1] = np.where(there, first[target] + place, fallback[:len(known), :-1])
            following.append(fallback)
            chances.append(now.astype(np.float32))
            before = now
        self.following, self.chances = np.concatenate(following), np.concatenate(chances)

    def score(self, texts: list[bytes], runs: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
        """Log10 probability of each text, but for grams that neither the tree nor ``runs`` has.

        ``runs`` are grams after rare contexts, sorted, with their log ``chances``.  The
        grams left over are returned with the ``text`` they are in and their ``times`` there.

        Long runs are cut into pieces that are read side by side; each begins with
        the bytes before it, after which its state is the same as in one long run.
        """
        read = [symbols_of(text) for text in texts]
        joined = b"".join(read)
        data = self.column[np.frombuffer(joined, np.uint8)]
        pieces = -(-len(data) // PIECE)
        padded = np.concatenate([np.full(DEPTH, self.column[END[0]]), data, np.zeros(pieces * PIECE - len(data), np.int32)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, PIECE + DEPTH)[::PIECE]
        state, out = np.zeros(pieces, np.int32), np.empty((PIECE, pieces), np.float32)
        for at in range(PIECE + DEPTH):
            symbol = rows[:, at]
            if at >= DEPTH:
                out[at - DEPTH] = np.where(state >= self.first_longest, self.chances[state, symbol], np.nan)
            state = self.following[state, symbol]
        values = out.T.ravel()[:len(data)].astype(float)
        ends = np.cumsum([len(r) for r in read])
        starts = ends - [len(r) for r in read] + DEPTH
        rare = np.flatnonzero(np.isnan(values))
        values[rare] = 0
        text = np.searchsorted(ends, rare, "right")
        rare, text = rare[rare >= starts[text]], text[rare >= starts[text]]
        grams, of = np.unique(grams_at(joined)[rare - DEPTH], return_inverse=True)
        place = np.searchsorted(runs, grams)
        known = np.append(runs, -1)[place] == grams
        values[rare] = np.where(known, np.append(chances, 0)[place], 0)[of]
        left, times = np.unique(text[~known[of]] * len(grams) + of[~known[of]], return_counts=True)
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return (sums[ends] - sums[starts]) / np.log(10), pd.DataFrame(
            {"text": left // max(1, len(grams)), "gram": grams[left % max(1, len(grams))], "times": times})


def gram_counts(texts: DataFrame) -> DataFrame:
    """Every ``gram`` of ``texts`` (``text`` as binary, ``held_out``), how often it occurs (``seen``), and how often
    in those to learn from (``n``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for held_out, rows in batch.groupby("held_out"):
                for block in blocks(rows["text"].tolist()):
                    grams, n = count_grams(block)
                    yield pd.DataFrame({"gram": grams, "seen": n, "n": 0 if held_out else n})

    return (texts.select("text", "held_out").mapInPandas(_summed(count, "gram"), "gram long, seen long, n long")
            .groupBy("gram").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n")).checkpoint())


def learn_tree(texts: DataFrame, grams: DataFrame | None = None) -> SuffixTree:
    """Count all contexts of ``texts`` (``text`` as binary) and build the frequent part of the tree.

    ``grams`` are the :func:`gram_counts` of the texts, if they are known.
    """
    grams = gram_counts(texts.withColumn("held_out", F.lit(False))) if grams is None else grams
    depths = F.explode(F.array(*[F.struct(
        F.lit(d).alias("depth"), F.shiftright("gram", 8).bitwiseAND((1 << 8 * d) - 1).alias("context"))
        for d in range(DEPTH + 1)])).alias("at")
    counts = (grams.where("n > 0").select(depths, F.col("gram").bitwiseAND(255).alias("symbol"), "n")
              .groupBy("at", "symbol").agg(F.sum("n").alias("n")).checkpoint())
    contexts = counts.groupBy("at").agg(F.sum("n").alias("total"))
    positions = contexts.where("at.depth = 0").agg(F.sum("total")).first()[0] or 0
    kept = contexts.where((F.col("at.depth") == 0) | (F.col("total") >= RAREST * positions)).select("at")
    return SuffixTree(counts.join(kept, "at").select("at.depth", "at.context", "symbol", "n").toPandas())


def rare_chances(grams: DataFrame, tree: SuffixTree) -> DataFrame:
    """``gram``, ``seen`` and the log ``chance`` of every gram whose context is too rare for ``tree``.

    All contexts that end in the same two bytes are worked out in one group; those of
    a single byte have at most 65,536 continuations, which are counted beforehand.
    """
    pairs = grams.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    n = np.bincount(pairs["pair"].to_numpy(int), pairs["n"].to_numpy(float), 1 << 16)
    alone = n.reshape(256, 256).sum(axis=0)
    after_one = chances_after(np.arange(1 << 16), n, np.tile(np.log((alone + 1) / (alone.sum() + 256)), 256))

    frequent = tree.longest  # not the whole tree, which would be sent to each task

    def work_out(rows: pd.DataFrame) -> pd.DataFrame:
        gram, n = rows["gram"].to_numpy(), rows["n"].to_numpy(float)
        chance = after_one[gram & 0xFFFF]
        for depth in range(2, DEPTH + 1):
            runs, one, place = np.unique(gram & ((1 << 8 * (depth + 1)) - 1), return_index=True, return_inverse=True)
            chance = chances_after(runs, np.bincount(place, n), chance[one])[place]
        return rows[["gram", "seen"]].assign(chance=chance)[~np.isin(gram >> 8, frequent)]

    ending = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    return (grams.groupBy(F.pmod(F.xxhash64(ending), F.lit(GROUPS)).alias("group"))
            .applyInPandas(work_out, "gram long, seen long, chance double").checkpoint())


def most_seen(runs: DataFrame, most: int) -> DataFrame:
    """The runs seen at least as often as some power of two, the lowest that leaves no more than ``most``."""
    power = F.floor(F.log2("seen"))
    least = 64
    for row in sorted(runs.groupBy(power.alias("power")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        least = row["power"]
    return runs.where(power >= least)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in blocks(batch["text"].tolist()):
                words, n = np.unique(np.concatenate([word_hashes(text) for text in block]), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return (texts.select("text").mapInPandas(_summed(count, "word"), "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a tree, and with word counts, learned from those not ``held_out``.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a condition on them.  Tokens
    are words and one end per text.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 of
    the product of the tokens' add-one shares in training) and ``score`` (log10
    probability of the text by the tree).

    Null texts count as empty.  Rows are scored one by one, so repeated rows and
    null or repeated ids are kept as they are.  Other columns are ignored.  If
    nothing is left to learn from, all bytes are equally likely.  An empty table
    gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    training = rows.where("not held_out")
    grams, counts = gram_counts(rows), _word_counts(training)
    tree = learn_tree(training, grams)
    rare_runs = rare_chances(grams, tree)
    held = most_seen(rare_runs, HELD_RUNS).select("gram", "chance").toPandas().sort_values("gram")
    runs, chances = held["gram"].to_numpy(np.int64), held["chance"].to_numpy(float)
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = words + ends, distinct + (ends > 0)
    frequent = counts.where(F.col("n") >= max(1, FREQUENT * total)).where(F.lit(total > 0)).toPandas().sort_values("word")
    known, times = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(float)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each text, and one for each of its words and grams that isn't held here."""
        for batch in batches:
            at = 0
            for block in blocks(batch["text"].tolist()):
                scores, left = tree.score(block, runs, chances)
                if len(left):
                    yield pd.DataFrame({
                        "row": batch["row"].to_numpy()[at + left["text"].to_numpy()], "word": left["gram"], "is_gram": True,
                        "times": left["times"], "n_tokens": 0, "n_known": 0, "base": 0.0, "score": 0.0})
                for row, text, value in zip(batch["row"].iloc[at:at + len(block)], block, scores):
                    word, n = np.unique(word_hashes(text).view(np.int64), return_counts=True)
                    place = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
                    found = known[place] == word if len(known) else np.zeros(len(word), bool)
                    base = n[found] @ np.log10(times[place[found]] + 1) + np.log10(ends + 1)
                    rare = np.flatnonzero(~found)
                    yield pd.DataFrame({
                        "row": row, "word": np.append(word[rare], row), "is_gram": False, "times": np.append(n[rare], 0),
                        "n_tokens": np.append(np.zeros(len(rare), int), n.sum() + 1),
                        "n_known": np.append(np.zeros(len(rare), int), n[found].sum() + (ends > 0)),
                        "base": np.append(np.zeros(len(rare)), base), "score": np.append(np.zeros(len(rare)), value)})
                at += len(block)

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    parts = numbered.select("row", "text").mapInPandas(
        _joined(score), "row long, word long, is_gram boolean, times long, n_tokens long, n_known long, base double, score double")
    n = F.when(F.col("times") > 0, F.coalesce("n", F.lit(0))).otherwise(0)
    known_parts = counts.select("word", F.lit(False).alias("is_gram"), "n", F.lit(0.0).alias("chance")).unionByName(
        rare_runs.select(F.col("gram").alias("word"), F.lit(True).alias("is_gram"),
                         F.lit(0).cast("long").alias("n"), (F.col("chance") / math.log(10)).alias("chance")))
    sums = parts.join(known_parts, ["word", "is_gram"], "left").groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10(n + 1)).alias("base"),
        F.sum(F.col("score") + F.col("times") * F.coalesce("chance", F.lit(0.0))).alias("score"))
    return (numbered.drop("text").join(sums, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score"))


def _summed(counts, key: str):
    """Add up the counts of many blocks, so that fewer rows leave the task."""
    return lambda batches: (frame.groupby(key, as_index=False, sort=False).sum()
                            for frame in _joined(counts, 1_000_000)(batches))


def _joined(rows, least: int = 100_000):
    """Hand on small frames together, as one for each batch costs less than one for each text."""
    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in rows(batches):
            held.append(frame)
            size += len(frame)
            if size > least:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    return together
