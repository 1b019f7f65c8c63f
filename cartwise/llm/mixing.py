"""Mix documents to target token shares of domains that are only predicted.

A naive Bayes classifier, learned from a labelled table, gives each document a
probability for every domain.  Projected gradient descent then fits rates
from 0 to 1, so that documents taken at these rates are expected to have the wanted
number of tokens in each domain.  Everything is DataFrame operations.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import work_root

LABELLED = 20_000
WORDS = 300
TELLING = 1.5
STEPS = 30
#: Rates that miss 1 by no more than this count as 1.
SLACK = 0.05


def _words(text: str = "text") -> Column:
    return F.split(F.lower(F.trim(F.coalesce(text, F.lit("")))), r"\s+")


def _constant(values: list, kind: str) -> Column:
    """Nested lists as one constant column."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def learn_domains(labelled: DataFrame) -> tuple[list[str], list[float], dict[str, list[float]]]:
    """Domains, their evidence without any telling word, and what each telling word adds.

    ``labelled`` has ``text`` and ``domain``.  At most ``LABELLED`` rows are used, the
    first in the order of a hash of their text.  A word is telling if some domain's
    documents have it at least ``TELLING`` times as often as documents do on average.
    """
    sample = (labelled.where("domain is not null").select("domain", "text").orderBy(F.xxhash64("text"), "domain")
              .limit(LABELLED).select("domain", F.array_distinct(_words()).alias("words")).checkpoint())
    sizes = dict(sorted(map(tuple, sample.groupBy("domain").count().collect())))
    domains, total = list(sizes), sum(sizes.values())
    if not domains:
        return [], [], {}
    found = sample.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    counts = [F.col(f"n{i}") for i in range(len(domains))]
    excess = F.greatest(*[n - TELLING * sizes[d] / total * sum(counts) for n, d in zip(counts, domains)], F.lit(0.0))
    best = found.withColumn("excess", excess).where("excess > 0").orderBy(F.desc("excess"), "word").limit(WORDS).collect()
    shares = {row["word"]: [(row[f"n{i}"] + 0.1) / (sizes[d] + 0.2) for i, d in enumerate(domains)] for row in best}
    without = [math.log(sizes[d] / total) + sum(math.log(1 - share[i]) for share in shares.values())
               for i, d in enumerate(domains)]
    return domains, without, {word: [math.log(p / (1 - p)) for p in share] for word, share in shares.items()}


def domain_chances(without: list[float], telling: dict[str, list[float]]) -> Column:
    """Relative probabilities of the domains, given the document's ``words``."""
    known = _constant(list(telling), "array<string>")
    table = _constant(list(telling.values()), "array<array<double>>")
    hits = F.transform(F.array_intersect("words", known), lambda word: F.get(table, F.array_position(known, word).cast("int") - 1))
    sums = F.aggregate(hits, _constant(without, "array<double>"), lambda total, row: F.zip_with(total, row, lambda a, b: a + b))
    return F.transform(F.array(sums), lambda all_: F.transform(all_, lambda x: F.exp(x - F.array_max(all_))))[0]


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                  kept_whole: Collection[str] = ()) -> DataFrame:
    """Add ``tokens``, ``chances``, ``rate`` and ``copies`` to ``docs``.

    ``labelled`` (``text``, ``domain``) is what to learn from.  ``targets`` has each
    domain's share of the tokens wanted; domains without one are wanted nowhere.  The
    total is the largest that needs no document more than once.  If ``kept_whole``
    names domains, only they limit the total: others that are too scarce for their
    share fall short of it, and nothing else is left out for that.  ``chances`` maps
    domains to probabilities.  ``copies`` is the rate rounded up or down by a hash of
    ``doc_id`` and text, so that it is right on average.

    Null and empty texts have no tokens and keep the rate of their probabilities.
    Repeated rows get equal results.  If nothing is labelled, every rate is 1.  An
    empty table gives an empty result.  Columns of ``docs`` with the names of the
    results are replaced.
    """
    work_root(docs.sparkSession)
    docs = docs.drop("tokens", "chances", "rate", "copies")
    domains, without, telling = learn_domains(labelled)
    tokens = F.size(F.filter("words", lambda word: word != "")).cast("long")
    if not domains:
        return docs.withColumn("words", _words()).select(
            *docs.columns, tokens.alias("tokens"), F.lit(None).cast("map<string,double>").alias("chances"),
            F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    found = (docs.withColumn("words", _words()).withColumns({
        "tokens": tokens, "chances": domain_chances(without, telling)}).drop("words"))
    total = F.aggregate("chances", F.lit(0.0), lambda a, b: a + b)
    found = found.withColumn("chances", F.transform("chances", lambda x: F.round(x / total, 2)))

    # Documents with the same probabilities share a rate; there are few distinct ones.
    cells = found.groupBy("chances").agg(F.sum("tokens").alias("tokens")).checkpoint()
    steps: list[list[float]] = []

    def rate() -> Column:
        if not steps:
            return F.lit(1.0)
        moves = _constant(steps, "array<array<double>>")
        dot = lambda move: F.aggregate(F.zip_with("chances", move, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.aggregate(moves, F.lit(1.0), lambda r, move: F.greatest(F.lit(0.0), F.least(F.lit(1.0), r - dot(move))))

    def expected() -> list[float]:
        return [x or 0.0 for x in cells.select("tokens", "chances", rate().alias("rate")).agg(
            *[F.sum(F.col("tokens") * F.col("rate") * F.get("chances", F.lit(i))) for i in range(len(domains))]).first()]

    have = expected()
    wanted = [targets.get(domain, 0.0) for domain in domains]
    fits = {domain: h / w for domain, h, w in zip(domains, have, wanted) if w > 0 and h > 0}
    whole = min([fits[domain] for domain in kept_whole if domain in fits] or fits.values(), default=0.0)
    goal = [min(h, w * whole) for h, w in zip(have, wanted)]
    now = have
    for _ in range(STEPS):
        step = [(x - g) / h if h else 0.0 for x, g, h in zip(now, goal, have)]
        if max(map(abs, step)) < 1e-3:
            break
        steps.append(step)
        now = expected()
    near = F.when(F.col("rate") >= 1 - SLACK, 1.0).otherwise(F.col("rate"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    return (found.withColumn("rate", rate()).withColumn("rate", near)
            .withColumns({"copies": F.floor(F.col("rate") + chance).cast("int"),
                          "chances": F.map_from_arrays(F.array(*map(F.lit, domains)), "chances")}))
