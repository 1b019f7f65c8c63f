"""Near-duplicate documents by an inverted join over MinHash signatures.

Each set of word shingles gets a signature.  A coordinate is made of several minimum
hashes, so two sets agree in it with the probability ``similarity ** minima``.
Documents are posted under each coordinate value of a prefix of the signature.  A
pair that agrees in at least ``MATCHES`` coordinates agrees somewhere in a prefix
that leaves out ``MATCHES - 1`` of them, so no such pair is missed.  At a similarity
of 0.75 a pair agrees in fewer coordinates once in a million times.

Long posting lists are never paired out:

1. Every member of a list is compared with the list's first member only.  Nearly
   all copies of one text are connected after that.
2. Merging skips what is connected.  Sets that share a list but are still apart,
   such as texts with the same boilerplate, are posted again under their rarest
   shingles.  The first shingle that two similar sets share, in an order from rare to
   common, comes early in both, and enough shingles follow it.  Sets with the same
   boilerplate and too much text of their own fail that, so they are never paired.
   The member of each list with the least text of its own is compared with all others
   first, and then the members that are still apart.

Both steps count the agreeing coordinates and confirm links on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import mix, word_hashes
from cartwise.session import work_root

SHINGLE_WORDS = 5
#: Coordinates and the minimum hashes in each.
SIGNATURE = (32, 3)
MATCHES = 2
PREFIX = SIGNATURE[0] - MATCHES + 1
ROWS_AT_ONCE = 512
#: Counters that shingles share by hash to tell rare from common ones.  Any counts give
#: the same links; a power of two.
COUNTERS = 1 << 18
#: Set sizes are told apart in this many steps for each doubling.
SIZE_STEPS = 8
POSTS_AT_ONCE = 200_000
_random = np.random.default_rng(7)
_factors = _random.integers(0, 2**63, SIGNATURE[0] * SIGNATURE[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_places = _random.integers(0, 2**63, max(SHINGLE_WORDS, SIGNATURE[1]), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(len(words), SHINGLE_WORDS)
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        runs += words[place:place + len(runs)] * _places[place]
    return np.unique(mix(runs))


def signature(members: np.ndarray) -> np.ndarray:
    """The set's coordinates as signed 64-bit values; no two coordinates share values."""
    coordinates, minima = SIGNATURE
    least = np.full(len(_factors), 2**64 - 1, np.uint64)
    for at in range(0, len(members), ROWS_AT_ONCE):
        hashed = members[at:at + ROWS_AT_ONCE, None] * _factors
        np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=0), out=least)
    sums = (least.reshape(SIGNATURE) * _places[:minima]).sum(axis=1, dtype=np.uint64)
    return mix(sums + np.arange(coordinates, dtype=np.uint64)).view(np.int64)


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(text) for text in batch.pop("text")]
        batch["n_shingles"] = [len(s) for s in sets]
        batch["set_key"] = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        batch["signature"] = [signature(s) if len(s) else None for s in sets]
        yield batch


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["members"] = [shingles(text).view(np.int64) for text in batch.pop("text")]
        yield batch


def _count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        if len(batch):
            counts += np.bincount(np.concatenate(batch["members"].to_list()) & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"counter": used, "n": counts[used]})


def rare_posts(members: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """Posts of one set, as columns ``value``, ``size_step``, ``smaller``, ``size`` and ``rest``.

    ``rest`` is the number of shingles from the posted one on, from rare to common.
    Two sets of ``a`` and ``b`` shingles are similar enough if they share at least
    ``percent * (a + b) / (100 + percent)``, so that many must be left in both.  A set
    is posted once as the smaller of a pair, under its own size, and as the larger one
    under every size that its partner can have.
    """
    size = len(members)
    least = -(-percent * size // 100)
    rest = np.arange(size, least - 1, -1)
    order = np.lexsort((members, frequency[members & (COUNTERS - 1)]))[:len(rest)]
    values = members[order]
    own = (100 + percent) * rest >= 2 * percent * size
    most = np.minimum(size, (100 + percent) * rest // percent - size)
    first, last = (np.floor(np.log2(np.maximum(n, 1)) * SIZE_STEPS).astype(np.int64) for n in (least, most))
    steps = np.maximum(0, last - first + 1)
    at = np.repeat(np.arange(len(rest)), steps)
    step = first + np.arange(len(at)) - np.repeat(np.cumsum(steps) - steps, steps)
    own_step = int(np.floor(np.log2(size) * SIZE_STEPS))
    return np.concatenate([
        np.stack([values[own], np.full(own.sum(), own_step), np.ones(own.sum(), np.int64),
                  np.full(own.sum(), size), rest[own]]),
        np.stack([values[at], step, np.zeros(len(at), np.int64), np.full(len(at), size), rest[at]])], axis=1)


def _post_rare(frequency: np.ndarray, percent: int):
    names = ["set_id", "component", "value", "size_step", "smaller", "size", "rest"]

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for set_id, component, members in zip(batch["set_id"], batch["component"], batch["members"]):
                posts = rare_posts(np.asarray(members), frequency, percent)
                held.append(np.concatenate([np.full((1, posts.shape[1]), set_id), np.full((1, posts.shape[1]), component), posts]))
                n += posts.shape[1]
                if n > POSTS_AT_ONCE:
                    yield pd.DataFrame(dict(zip(names, np.concatenate(held, axis=1))))
                    held, n = [], 0
        if held:
            yield pd.DataFrame(dict(zip(names, np.concatenate(held, axis=1))))

    return post


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: ``(node, component)`` for every linked node.

    A component is named by its least node.  Alternates two steps until nothing
    changes: every node links its larger neighbours, then its smaller ones, to the
    least node it knows.  Least nodes are found by aggregation, so a node with very
    many links is never gathered in one task.
    """
    def hook(edges: DataFrame, upwards: bool) -> DataFrame:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if upwards else both.where("b < a")
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = (near.where("b > a") if upwards else near).join(least, "a")
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (out if upwards else out.unionByName(least.select("a", F.col("least").alias("b")))).where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = hook(hook(edges, True), False).checkpoint()
        before, now = now, state(edges)
    names = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        names.select("node", F.col("node").alias("component")))


def find_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links, its own included), ``kept`` (whether that is its own id) and ``text_key``
    (MD5 of the text, to find the row again if ids repeat).

    Texts that are null, empty or white space have no shingles and link with
    nothing.  Repeated rows are all returned; rows that share an id but not a text
    are linked by their own texts.  A null id counts as larger than any other, and
    a component of null ids has a null id and is kept.  An empty table gives an
    empty result.
    """
    work_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).select(
        F.col("doc_id"), F.md5("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType
    rows = (texts.withColumn("doc_id", F.col("doc_id").cast("string"))
            .mapInPandas(_fingerprints, "doc_id string, text_key string, n_shingles long, set_key binary, "
                                        "signature array<long>")
            .withColumn("doc_id", F.col("doc_id").cast(id_type)).checkpoint())

    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("text_key", "doc_id")).alias("source"), F.min("signature").alias("signature")).withColumn(
        "set_id", F.monotonically_increasing_id()).checkpoint()
    posts = sets.select("set_id", F.explode(F.slice("signature", 1, PREFIX)).alias("value"))
    lists = (posts.groupBy("value").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
             .where("first <> last").drop("last"))
    posts = posts.join(lists, "value").checkpoint()

    # One row per posted set, with all its members, for confirming links.
    posted = sets.join(posts.select("set_id").distinct(), "set_id").select("set_id", "signature", "source.*")
    same = posted["text_key"].eqNullSafe(texts["text_key"]) & posted["doc_id"].eqNullSafe(texts["doc_id"])
    full = (texts.join(posted, same).select("set_id", "signature", "text").mapInPandas(
        _full_sets, "set_id long, signature array<long>, members array<long>").dropDuplicates(["set_id"]).checkpoint())

    def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
        one = full.select(F.col("set_id").alias("a"), F.col("signature").alias("sa"), F.col("members").alias("ma"))
        two = full.select(F.col("set_id").alias("b"), F.col("signature").alias("sb"), F.col("members").alias("mb"))
        agree = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda same: same))
        shared = F.size(F.array_intersect("ma", "mb")).cast("long")
        return (pairs.join(one, "a").join(two, "b").where(agree >= MATCHES)
                .where(100 * shared >= percent * (F.size("ma") + F.size("mb") - shared)).select("a", "b"))

    links = confirmed(posts.where("set_id <> first").select(
        F.col("set_id").alias("a"), F.col("first").alias("b")).distinct(), full).checkpoint()
    found = components(links)

    placed = (posts.join(found, posts["set_id"] == found["node"], "left")
              .select("value", "set_id", F.coalesce("component", "set_id").alias("component")))
    apart = (placed.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("value"))
    again = full.join(placed.join(apart, "value").select("set_id", "component").distinct(), "set_id").checkpoint()

    # At most COUNTERS rows, whatever the size of the corpus.
    counted = (full.select("members").mapInPandas(_count_shingles, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted["counter"].to_numpy(int)] = counted["n"]
    rare = again.select("set_id", "component", "members").mapInPandas(_post_rare(frequency, percent), "set_id long, component long, value long, size_step int, "
                                                             "smaller int, size int, rest int").checkpoint()
    lists = rare.groupBy("value", "size_step").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("smaller").alias("s"), F.max("smaller").alias("t"))
    rare = rare.join(lists.where("x <> y and s <> t").select("value", "size_step"), ["value", "size_step"]).checkpoint()
    similar_enough = ("(a.size, a.set_id) < (b.size, b.set_id) and "
                      f"{100 + percent} * least(a.rest, b.rest) >= {percent} * (a.size + b.size)")

    def across(some: DataFrame, others: DataFrame, condition: str) -> DataFrame:
        """Pairs from one list and different components."""
        return (some.alias("a").join(others.alias("b"), ["value", "size_step"])
                .where("a.component <> b.component").where(condition)
                .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())

    leaders = rare.groupBy("value", "size_step").agg(
        F.min(F.struct(F.expr("size - rest"), "set_id", "component")).alias("leader")).select(
        "value", "size_step", "leader.*")
    led = confirmed(across(leaders, rare, "true"), again).checkpoint()
    of = again.select("set_id", "component")
    joined = components(led.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select(
        F.col("ca").alias("a"), F.col("cb").alias("b"))).withColumnRenamed("component", "now")

    def renamed(posts: DataFrame) -> DataFrame:
        return posts.join(joined, posts["component"] == joined["node"], "left").withColumn(
            "component", F.coalesce("now", "component")).drop("node", "now")

    more = led.unionByName(confirmed(across(
        renamed(rare.where("smaller = 1")), renamed(rare.where("smaller = 0")), similar_enough), again)).checkpoint()
    if not more.isEmpty():
        found = components(links.unionByName(more))

    placed = (sets.select("set_key", "set_id").join(found, sets["set_id"] == found["node"], "left")
              .select("set_key", F.coalesce("component", "set_id").alias("component")))
    grouped = rows.drop("signature").join(placed, "set_key", "left")
    ids = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(ids, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")
