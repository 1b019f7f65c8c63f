"""Documents with equal texts, found by polynomial fingerprints that can be put together from pieces.

The hash of a text is a sum over its bytes, each times a power of a base that counts
the bytes after it.  A piece of a text can thus be hashed anywhere: shifted by the
length of what follows it, its hash is its share of the whole text's.  Long texts are
dealt out in pieces, so no task hashes a huge document alone.

Equal fingerprints don't prove equal texts.  So the texts behind each shared
fingerprint are compared piece by piece: a piece that is the same everywhere has equal
least and greatest values.  Both are partial aggregates, which hold one piece at a
time and let no number of copies pile up in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import work_root

#: A fingerprint has one hash modulo each of these.
PRIMES = (2**31 - 1, 2**31 - 19, 2**31 - 61)
#: Bytes that are hashed in one go; longer texts are cut up.
PIECE = 1 << 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"
PRINT = ["size", "hashes"]


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base`` to the powers ``n - 1`` to 0, modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out[len(out) - n:]


def piece_hashes(attempt: int) -> Callable:
    """A function of pieces and the number of bytes after each: their shares of the texts' hashes.

    Every attempt has its own random bases.
    """
    chosen = [(int(np.random.default_rng([attempt, prime]).integers(prime // 2, prime)), prime) for prime in PRIMES]

    @F.pandas_udf("array<long>")
    def hashes(piece: pd.Series, after: pd.Series) -> pd.Series:
        longest = max(map(len, piece), default=0)
        tables = [powers(base, prime, longest) for base, prime in chosen]
        out = []
        for data, shift in zip(piece, after):
            values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
            sums = [int(values @ table[longest - len(values):]) for table in tables]
            out.append([total % prime * pow(base, int(shift), prime) % prime
                        for total, (base, prime) in zip(sums, chosen)])
        return pd.Series(out, dtype=object)

    return hashes


def normalised_texts(docs: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").cast("binary")
    return docs.select("doc_id", body.alias("body")).select(
        "*", F.octet_length("body").alias("size"), F.sha2("body", 256).alias("text_sha256"))


def long_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of long texts, with their ``part``, the bytes ``after`` them and the ``row`` they belong to.

    They are saved, as rows would get other numbers if a lost part were made again in
    another order.
    """
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(PIECE))
    return (normalised_texts(docs.where(F.octet_length("text") > PIECE)).where(F.col("size") > PIECE)
            .withColumn("row", F.monotonically_increasing_id())
            .select("*", F.posexplode(starts).alias("part", "start"))
            .select("doc_id", "row", "size", "text_sha256", "part", F.expr(f"substring(body, start + 1, {PIECE})").alias("piece"),
                    F.greatest(F.col("size") - F.col("start") - PIECE, F.lit(0)).alias("after"))
            .repartition("row", "part").checkpoint())


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document, which one of those with the same text stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Runs of white space
    (space and the control characters 9 to 13) count as one space, and null as an empty
    text.  Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id
    with this text), ``group_size``, ``kept`` and ``text_sha256`` of the text that was
    compared.  Just one row of a group is kept, also if rows are repeated.  Rows without
    an id come last; ``keep_id`` is null if the group has no other rows.  An empty table
    gives no rows.
    """
    folder = f"{work_root(docs.sparkSession)}/exact-copies-{uuid.uuid4().hex}"
    pieces = long_pieces(docs)

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    for attempt in count():
        hashes = piece_hashes(attempt)
        short = normalised_texts(docs).where(F.col("size") <= PIECE).withColumn("hashes", hashes("body", F.lit(0)))
        shares = pieces.select("doc_id", "row", "size", "text_sha256", hashes("piece", "after").alias("share"))
        long = shares.groupBy("doc_id", "row", "size", "text_sha256").agg(F.array(
            *[F.sum(F.col("share")[place]) % prime for place, prime in enumerate(PRIMES)]).alias("hashes"))
        prints = saved(short.select("doc_id", *PRINT, "text_sha256", F.lit(None).cast("long").alias("row"))
                       .unionByName(long).withColumn("number", F.monotonically_increasing_id()), f"prints-{attempt}")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
        shared = saved(prints.groupBy(*PRINT).agg(F.count(F.lit(1)).alias("group_size"), first.alias("first"))
                       .where(F.col("group_size") > 1), f"shared-{attempt}")
        compared = (short.select(*PRINT, F.lit(0).alias("part"), F.col("body").alias("piece"))
                    .unionByName(pieces.join(prints.select("row", "hashes"), "row").select(*PRINT, "part", "piece"))
                    .join(shared, PRINT, "left_semi").groupBy(*PRINT, "part")
                    .agg(F.min("piece").alias("least"), F.max("piece").alias("greatest")))
        if compared.where(F.col("least") != F.col("greatest")).isEmpty():
            break
    return prints.join(shared, PRINT, "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.number") == F.col("number"), F.lit(True)).alias("kept"), "text_sha256")
