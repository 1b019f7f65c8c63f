"""Remove byte strings that repeat across documents, found on a Burrows-Wheeler transform.

Equal strings have to meet in one task, so texts are cut by content: the least hash
of the short grams inside a string, its anchor, is the same wherever the string
stands.

1. Anchors that only one text has can't belong to a repeat and are left out.
2. Of the other texts, each stretch with one shared anchor goes to that anchor's task.
   An anchor that very many texts have, such as one in a common line, would make too
   large a group.  Its stretches are cut once more, by a hash of each whole string.
3. A task sorts the suffixes of its stretches and takes their Burrows-Wheeler
   transform.  Breadth-first backward extension then finds where neighbouring
   suffixes part, by increasing length of their common prefix, and stops at the
   minimum length.  Suffixes that have not parted by then repeat each other.

Equal texts and equal stretches are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.words import mix
from cartwise.session import work_root

GRAM = 16
LAST_ID = 2**63 - 1
BLOCK_BYTES = 4_000_000
SORTED_BYTES = 200_000
ROWS_AT_ONCE = 100_000
#: One in so many texts is read to find the anchors that are common.
SAMPLED = 64
#: Bytes of stretches in the sample from which on an anchor is common: 5 MB in all texts.
COMMON = 80_000


def _gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal ``keys`` start, with the number of keys added, and a 48-bit hash of each run's key."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return np.append(starts, len(keys)), (mix(keys[starts]) >> np.uint64(16)).view(np.int64)


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings with one anchor: where each run starts, and the anchors.

    One more start is added: the number of such strings in the text.  Anchors have 48
    bits, as shuffles compress what is left zero; a chance match only costs a comparison.
    """
    if len(text) < length:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    least = _gram_hashes(text)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return _runs(least)


def string_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``anchored_runs``, with a hash of all its bytes in place of a string's anchor.

    So the strings of a run are all equal, and the first stands for them.
    """
    grams = _gram_hashes(text)
    count = len(text) - length + 1
    whole = np.zeros(count, np.uint64)
    for at in [*range(0, length - GRAM, GRAM), length - GRAM]:
        whole = mix(whole ^ grams[at:at + count])
    return _runs(whole)


def suffix_order(text: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``length`` bytes, each ending at its separator.

    ``left``: bytes before the separator.  Ranks by the first 7 bytes are doubled
    in length until they reach that far.
    """
    n, known = len(text), 7
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).tobytes()
    whole = np.minimum(left, known).astype(np.uint64)
    beyond = np.uint64(8) * (np.uint64(8) - whole)
    key = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64) >> np.minimum(beyond, np.uint64(63))
    key = np.where(whole > 0, key << (beyond - np.uint64(8)) % np.uint64(64) << np.uint64(3) | whole, np.uint64(0))
    while True:
        order = np.argsort(key)
        if known > length:
            return order
        key = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        rest = np.where(left >= known, rank[np.minimum(np.arange(n) + known, n - 1)] + np.uint64(1), np.uint64(0))
        key, known = rank * np.uint64(n + 1) + rest, 2 * known


def parted(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` bytes with the one before it in ``order``.

    ``symbols``: bytes plus 1, and 0 for separators.
    """
    transform = symbols[order - 1]
    shorter = np.argsort(transform, kind="stable")  # row of each suffix without its first byte
    first = symbols[order]
    apart = np.concatenate([[True], first[1:] != first[:-1]]) | (first == 0)
    together = np.flatnonzero(~apart)
    for _ in range(length - 1):
        interval = np.cumsum(apart, dtype=np.int32)
        parts = interval[shorter[together]] != interval[shorter[together - 1]]
        apart[together[parts]] = True
        together = together[~parts]
    return apart


def repeated_spans(stretches: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans covered by strings that a stretch with a smaller owner has too.

    Returns the number of the stretch, and where in it each span starts and stops.
    """
    sizes = np.array([len(s) + 1 for s in stretches])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8)
    left = np.repeat(ends - 1, sizes) - np.arange(len(text))
    symbols = np.where(left > 0, text.astype(np.uint16) + np.uint16(1), np.uint16(0))
    order = suffix_order(text, left, length)
    groups = np.flatnonzero(parted(symbols, order, length))
    owner = np.where(left >= length, np.repeat(owners, sizes), LAST_ID)[order]
    smallest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(order))))
    repeats = np.zeros(len(text) + 2, bool)
    repeats[order + 1] = (left[order] >= length) & (np.repeat(owners, sizes)[order] > smallest)
    edges = np.flatnonzero(repeats[1:] != repeats[:-1])
    starts, stops = edges[::2], edges[1::2] + length - 1
    number = np.searchsorted(ends, starts, "right")
    begin = ends[number] - sizes[number]
    return number, starts - begin, stops - begin


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``text_hash`` and ``anchors``: the anchors that a text with another hash has as well.

    An anchor that several texts of one batch have is sent on once; the others are
    marked as known and dealt out by their text.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("text_hash")
            found = [np.unique(anchored_runs(text, length)[1]) for text in batch["text"]]
            row = np.repeat(np.arange(len(batch)), [len(a) for a in found])
            if not len(row):
                continue
            anchor = np.concatenate(found)
            order = np.argsort(anchor, kind="stable")
            anchor, row = anchor[order], row[order]
            again = np.concatenate([[False], anchor[1:] == anchor[:-1]])
            salt = np.where(again, row + 1, 0)
            posts = pd.DataFrame({
                "dealt_by": anchor ^ salt, "salt": salt, "known": again | np.append(again[1:], False),
                "text_hash": batch["text_hash"].to_numpy()[row]})
            yield posts.iloc[np.argsort(row, kind="stable")]  # a text's posts together take less room in a shuffle

    posts = texts.select("text_hash", "text").mapInPandas(find, "dealt_by long, salt long, known boolean, text_hash long")
    same = Window.partitionBy("dealt_by")
    other = F.min("text_hash").over(same) != F.max("text_hash").over(same)
    return (posts.withColumn("shared", F.col("known") | other).where("shared")
            .groupBy("text_hash").agg(F.collect_set(F.col("dealt_by").bitwiseXOR(F.col("salt"))).alias("anchors")))


def common_anchors(texts: DataFrame, length: int) -> set[int]:
    """Anchors whose stretches are too many for one task, judged by a sample of ``texts`` (``text_hash``, ``text``)."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchored_runs(text, length) for text in batch.drop_duplicates("text_hash")["text"]]
            if found:
                rows = pd.DataFrame({"anchor": np.concatenate([anchors for _, anchors in found]),
                                     "n": np.concatenate([np.diff(starts) + length - 1 for starts, _ in found])})
                yield rows.groupby("anchor", as_index=False).sum()

    rows = (texts.where(F.pmod("text_hash", F.lit(SAMPLED)) == 0).select("text_hash", "text")
            .mapInPandas(find, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= COMMON).select("anchor").collect())
    return {row["anchor"] for row in rows}


def find_repeats(texts: DataFrame, length: int, common: set[int]) -> DataFrame:
    """``text_id`` and ``spans``: what strings of texts with a smaller ``owner`` cover.

    ``texts`` has ``text_id``, ``owner`` (long), ``text`` (binary) and ``anchors``.
    Stretches of ``common`` anchors are dealt out string by string.
    """
    columns = ["anchor", "text_id", "owner", "start", "stop", "stretch"]

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, out = {}, []
            batch = batch.sort_values("owner")
            for text_id, owner, text, anchors in zip(batch["text_id"], batch["owner"], batch["text"], batch["anchors"]):
                starts, own = anchored_runs(text, length)
                runs = []
                for i in np.flatnonzero(np.isin(own, anchors)):
                    start, stop = int(starts[i]), int(starts[i + 1]) + length - 1
                    if own[i] not in common:
                        runs.append((own[i], start, stop, text[start:stop]))
                        continue
                    inner, keys = string_runs(text[start:stop], length)
                    for key, first, after in zip(keys, (start + inner).tolist(), (start + inner[1:]).tolist()):
                        runs.append((key, first, after + length - 1, text[first:first + length]))
                repeats: list[list[int]] = []
                for key, start, stop, stretch in runs:
                    if seen.setdefault(stretch, owner) >= owner:
                        out.append((key, text_id, owner, start, stop, stretch))
                    elif repeats and start <= repeats[-1][1]:
                        repeats[-1][1] = stop
                    else:
                        repeats.append([start, stop])
                out += [(text_id, text_id, owner, *span, None) for span in repeats]
                if len(out) > ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    def compare(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Spans in stretches in order of their anchor; parts that fit a processor's cache sort fastest."""
        rest = block[block.duplicated("anchor", keep=False)]
        place = np.cumsum(rest["stop"] - rest["start"]).groupby(rest["anchor"], sort=False).transform("min")
        for _, part in rest.groupby(place // SORTED_BYTES):
            number, start, stop = repeated_spans(part["stretch"].tolist(), part["owner"].to_numpy(), length)
            begin = part["start"].to_numpy()[number]
            yield pd.DataFrame({"text_id": part["text_id"].to_numpy()[number], "start": begin + start, "stop": begin + stop})

    def by_anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come in order of their anchor and owner; blocks end between two anchors.

        A stretch that a smaller owner has too is a repeat as a whole and is not held.
        """
        held, size, limit = [], 0, BLOCK_BYTES
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += int((batch["stop"] - batch["start"]).sum())
                if size <= limit:
                    continue
            if not held:
                return
            block = pd.concat(held, ignore_index=True)
            copies = block["stretch"].isna() | (block["owner"] > block.groupby("stretch")["owner"].transform("min"))
            yield block.loc[copies, ["text_id", "start", "stop"]]
            block = block[~copies]
            ended = block["anchor"] != block["anchor"].iloc[-1] if batch is not None and len(block) else block["anchor"].notna()
            yield from compare(block[ended])
            held = [block[~ended]]
            size = int((held[0]["stop"] - held[0]["start"]).sum())
            limit = max(BLOCK_BYTES, 2 * size)

    return (texts.mapInPandas(stretches, "anchor long, text_id long, owner long, start long, stop long, stretch binary")
            .repartition("anchor").sortWithinPartitions("anchor", "owner")
            .mapInPandas(by_anchor, "text_id long, start long, stop long")
            .groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))


def _cutter(whole_characters: bool):
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(text, spans):
            kept, at, runs = [], 0, 0
            merged: list[list[int]] = []
            for span in found if found is not None else ():
                if merged and span["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["stop"])
                else:
                    merged.append([span["start"], span["stop"]])
            for start, stop in merged:
                while whole_characters and start < stop and data[start] & 0xC0 == 0x80:
                    start += 1
                while whole_characters and start < stop < len(data) and data[stop] & 0xC0 == 0x80:
                    stop -= 1
                if start < stop:
                    kept.append(data[at:start])
                    at, runs = stop, runs + 1
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data) - len(kept), runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut


def remove_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Cut from each text what strings of ``length`` bytes cover that a smaller id's text has too.

    Texts are compared as UTF-8 bytes, as they are in ``docs``, and never across
    documents.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes) to the columns of ``docs``, whose own columns of
    these names are replaced.  With ``whole_characters`` a run keeps the bytes of
    characters that it covers in part, so what remains is valid text.

    ``doc_id`` must be an integer; null counts as larger than any other.  Rows with
    equal ids, repeated rows included, are never cut for each other.  Null texts
    count as empty; texts shorter than ``length`` stay whole.  An empty table gives
    an empty result.
    """
    work_root(docs.sparkSession)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
                        text.alias("text"), F.md5(text).alias("text_key"), F.xxhash64(text).alias("text_hash"))
    owner = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(LAST_ID))

    def with_texts(found: DataFrame) -> DataFrame:
        """Rows of ``keyed`` with what was found for their text.

        Only the hash is a join key, as a range isn't taken for one.  So all joins
        here deal out by it, and the texts are shuffled once.
        """
        key = F.col("found_key")
        return keyed.join(found.withColumnRenamed("text_key", "found_key"), "text_hash").where(
            F.col("text_key").between(key, key)).drop("found_key")

    firsts = (keyed.groupBy("text_hash", "text_key").agg(F.min(owner).alias("first"))
              .withColumn("text_id", F.monotonically_increasing_id()).checkpoint())
    common = common_anchors(keyed, length)
    shared = _shared_anchors(keyed.select("text", "text_hash"), length)
    spans = find_repeats(
        with_texts(firsts.join(shared, "text_hash")).where(owner <= F.col("first")).withColumn("owner", owner), length, common)
    found = firsts.join(spans, "text_id", "left").select("text_hash", "text_key", "first", "spans")
    size = F.octet_length("text").cast("long")
    copy = (owner > F.col("first")) & (size >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("stop")))
    return (with_texts(found)
            .withColumn("cut", _cutter(whole_characters)("text", F.when(copy, all_of_it).otherwise(F.col("spans"))))
            .select(*[F.col("text").cast("string").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
                    size.alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept"))
