"""Texts with common boilerplate, just above and just below the similarity that links them.

All texts are made up for the tests.
"""

import itertools
import random

import numpy as np

from cartwise.llm import near_duplicates


def boilerplate_texts(n):
    """Each text has the same 80 words, some words changed, and an ending of its own."""
    draw = random.Random(11)
    base = [f"common{i}" for i in range(80)]
    out = []
    for i in range(n):
        words = base[:]
        for at in draw.sample(range(80), draw.randint(0, 3)):
            words[at] = f"changed{i}"
        out.append(" ".join(words + [f"own{i}x{j}" for j in range(draw.randint(0, 25))]))
    return out


def linked(a, b):
    shared = len(np.intersect1d(a, b))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def least_reachable(sets):
    least = list(range(len(sets)))
    pairs = [p for p in itertools.combinations(range(len(sets)), 2) if linked(sets[p[0]], sets[p[1]])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_boilerplate_groups_equal_brute_force(spark):
    texts = boilerplate_texts(150)
    expected = least_reachable([near_duplicates.shingles(text.encode()) for text in texts])
    assert 10 < len(set(expected)) < 140
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.find_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == list(enumerate(expected))


def test_rare_posts_meet_for_every_similar_pair_and_few_others():
    sets = [near_duplicates.shingles(text.encode()).view(np.int64) for text in boilerplate_texts(150)]
    for sizes in (range(1, 9), range(20, 60, 7)):
        sets += [np.arange(n, dtype=np.int64) for n in sizes]
    mask = near_duplicates.COUNTERS - 1
    counted = np.bincount(np.concatenate(sets) & mask, minlength=mask + 1)
    for frequency, few in ((counted, True), (np.zeros_like(counted), False)):
        posts = [near_duplicates.rare_posts(s, frequency, 75).T.tolist() for s in sets]
        smaller = [{(v, step): rest for v, step, side, _, rest in p if side} for p in posts]
        larger = [{(v, step): rest for v, step, side, _, rest in p if not side} for p in posts]
        met = apart = 0
        for a, b in itertools.permutations(range(len(sets)), 2):
            if (len(sets[a]), a) > (len(sets[b]), b):
                continue
            needed = 75 * (len(sets[a]) + len(sets[b]))
            meet = any(175 * min(rest, larger[b].get(key, 0)) >= needed for key, rest in smaller[a].items())
            similar = linked(sets[a], sets[b])
            assert meet or not similar
            met += meet
            apart += not similar
        assert not few or met < apart / 2
