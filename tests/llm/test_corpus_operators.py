"""Corpus operators against brute force, exact round trips and held-out accuracy.

All rows are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.llm import (chat, jobs, language, mixing, near_duplicates, neighbours, packing, repeats, sharding,
                          suffix_model, top_k)

SCHEMA = "doc_id long, text string, kept string"
VOCABULARY = os.environ["TOKENIZER_DIR"]


def texts():
    """Documents with copies, near copies, a shared passage, and odd rows."""
    random.seed(5)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(300)]
    made = [random.choices(words, k=n) for n in (60, 61, 80, 200, 30, 3, 1)]
    near = made[3][:]
    near[50] = "Changed"
    passage = " ".join(made[0][:20])
    rows = [" ".join(m) for m in made] + [" ".join(near), passage + " " + " ".join(made[1][::-1]), " ".join(made[2]),
                                          None, "", " \n ", "x" * 20_000, "x" * 120, " ".join(made[4]).upper()]
    return [(i, text, "other") for i, text in enumerate(rows)] + [(2, rows[2], "again"), (None, rows[0], None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def cut_by_brute_force(rows):
    rows = [(i, (text or "").encode()) for i, text, *_ in rows]
    first = {}
    for i, data in rows:
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(order(i), first.get(data[at:at + 50], 2**63))
    expected = []
    for i, data in rows:
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            covered[at:at + 50] |= first[data[at:at + 50]] < order(i)
        expected.append((order(i), int(covered.sum()), bytes(np.frombuffer(data, np.uint8)[~covered])))
    return sorted(expected)


def cut(docs):
    got = repeats.remove_repeats(docs).select("doc_id", "n_removed", "kept").collect()
    return sorted((order(r.doc_id), r.n_removed, bytes(r.kept)) for r in got)


def test_repeats_equal_brute_force(docs, none):
    assert cut(docs) == cut_by_brute_force(texts())
    assert repeats.remove_repeats(none).count() == 0


def test_common_lines_are_dealt_out_string_by_string(spark, docs, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "COMMON", 1)
    assert cut(docs) == cut_by_brute_force(texts())
    monkeypatch.setattr(repeats, "COMMON", 20_000)
    random.seed(3)
    line = "This line stands in every one of these documents, each time elsewhere."
    around = lambda: "".join(random.choices("abcdefgh ", k=60))
    rows = [(i, around() + line + around()) for i in range(400)]
    hashed = spark.createDataFrame([(i, text.encode()) for i, text in rows], "text_hash long, text binary")
    assert repeats.common_anchors(hashed, 50)
    assert cut(spark.createDataFrame(rows, "doc_id long, text string")) == cut_by_brute_force(rows)


def test_near_duplicates_equal_brute_force(docs, none):
    sets = []
    for i, text, _ in texts():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append((i, {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a][1] and 100 * len(sets[a][1] & sets[b][1]) >= 75 * len(sets[a][1] | sets[b][1]) > 0:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(order(sets[k][0]) for k in range(len(sets)) if group[k] == g) for g in group}
    expected = [(order(i), len(s), least[g]) for (i, s), g in zip(sets, group)]
    got = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted((order(r.doc_id), r.n_shingles, order(r.component_id)) for r in got) == sorted(expected)
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_packing_keeps_every_id_once(docs, none):
    plain = Tokenizer.from_file(os.path.join(VOCABULARY, "byte_bpe_50k.json"))
    ranks = os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken")
    got = packing.pack_documents(docs, ranks, 64).collect()
    expected = []
    for i, text, _ in texts():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(order(i), at, zlib.crc32(ids[at:at + 64].tobytes())) for at in range(0, len(ids), 64)]
    assert sorted((order(r.doc_id), r.start, r.ids_crc32) for r in got) == sorted(expected)
    for _, own in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for piece in own:
            assert piece.offset == end
            end += piece.length
        assert end <= 64
    assert packing.pack_documents(none, ranks).count() == 0


def test_shards_move_rows_only_to_the_new_one(docs, none):
    got = sharding.shard_rows(docs, 3).collect()
    assert len(got) == len(texts())
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_rows(none, 3).count() == 0


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "<|im_end|> a<\\|b"), (1, 1, "assistant", "<|im_sep|>"), (1, 2, "assistant", None),
             (2, 0, "sys\ntem", "é"), (None, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    digest = hashlib.sha256("user\n<|im_end|> a<\\|b\nassistant\n<|im_sep|>\nassistant\n\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_chars) == (3, digest, len("<|im_sep|>"))
    assert got[2].turns_sha256 == hashlib.sha256("sys\ntem\né\n".encode()).hexdigest()
    assert got[None].n_turns == 1 and chat.format_conversations(rows.limit(0)).count() == 0


def test_vector_searches_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(300, 8)).round(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [
        (400, None), (401, [None] * 8), (402, [float("nan")] * 8), (None, [1.0] * 8), (403, [1.0]), (5, [99.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search, values in ((top_k.top_products, np.floor(64 * vectors)),
                           (lambda *a: neighbours.nearest_vectors(*a, relaxed=1.0), vectors)):
        got = search(table, F.col("vec_id") % 20 == 0, 7).collect()
        for query in range(0, 300, 20):
            scores = values @ values[query]
            best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
            own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
            assert [r[1] for r in own] == best
            assert np.allclose([r[2] for r in own], scores[best])
        assert search(table.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0


def test_languages_are_told_apart(spark, none):
    random.seed(1)
    kinds = {"aa": ["the", "there", "and", "in"], "bb": ["für", "über", "nicht", "und"]}
    rows = [(lang, " ".join(random.choices(words, k=20))) for lang, words in kinds.items() for _ in range(30)]
    docs = spark.createDataFrame([*rows, ("aa", None), (None, "12 !"), (None, "")], "lang string, text string")
    path = os.path.join(VOCABULARY, "byte_bpe_multi_50k.tiktoken")
    got = language.predict_languages(docs, docs.limit(40).unionByName(docs), path).collect()
    assert all(r.lang_pred == (r.lang if r.text and r.lang else "und") and 0 <= r.score <= 1 for r in got)
    empty = none.withColumn("lang", F.lit("x"))
    assert {r.lang_pred for r in language.predict_languages(docs, empty, path).collect()} == {"und"}


def test_suffix_tree_is_a_distribution(spark, docs, none):
    tree = suffix_model.learn_tree(docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    unseen = 256 - (tree.chances.shape[1] - 1)
    sums = np.exp(tree.chances[:, :-1].astype(float)).sum(axis=1) + unseen * np.exp(tree.chances[:, -1].astype(float))
    assert np.allclose(sums, 1, atol=1e-4)
    got = suffix_model.score_texts(docs, F.col("doc_id") % 2 == 0)
    assert got.count() == len(texts()) and got.where("score >= 0 or base_score >= 0 or score is null").count() == 0
    assert suffix_model.score_texts(none, F.lit(False)).count() == 0


def test_rare_contexts_count_wherever_they_are_held(spark, docs, monkeypatch):
    def scores():
        got = suffix_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
        return sorted((order(r.doc_id), r.base_score, r.score) for r in got)

    whole = scores()  # few texts, so every context is frequent
    for rarest, held_runs in [(0.01, 100), (2.0, 0), (2.0, 10**6)]:
        monkeypatch.setattr(suffix_model, "RAREST", rarest)
        monkeypatch.setattr(suffix_model, "HELD_RUNS", held_runs)
        assert np.allclose(scores(), whole, rtol=1e-5)


def test_mixing_meets_its_targets(spark, none):
    rows = [(i, "spam " * 5 + f"w{i}" if i % 2 else "calm " * 5 + f"w{i}", "bad" if i % 2 else "good") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, domain string")
    got = mixing.mix_documents(docs, docs, {"good": 0.8, "bad": 0.2}).where("doc_id is not null").collect()
    tokens = {d: sum(r.tokens * r.rate for r in got if r.domain == d) for d in ("good", "bad")}
    assert abs(tokens["good"] / sum(tokens.values()) - 0.8) < 0.02
    assert all(r.copies == 1 for r in got if r.domain == "good")
    labels = none.withColumn("domain", F.lit("x"))
    assert {r.rate for r in mixing.mix_documents(docs, labels, {"x": 1.0}).collect()} == {1.0}
    assert mixing.mix_documents(none, docs, {"good": 1.0}).count() == 0


def test_scarce_domains_leave_good_text_whole(spark, tmp_path):
    kinds = ["toxic"] * 2 + ["poor"] * 3 + ["good"] * 995
    rows = [(i, f"{kind} " * 5 + f"w{i}", int(kind == "good"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    copies = {kind: [] for kind in kinds}
    for row in jobs.mix_documents(spark, str(tmp_path)).collect():
        copies[kinds[row.doc_id]].append(row.copies)
    assert copies == {"toxic": [0] * 2, "poor": [1] * 3, "good": [1] * 995}


def test_domains_wanted_at_a_small_rate_stay(spark):
    rows = [(i, "spam " * 5 + f"w{i}" if i % 2 else "calm " * 5 + f"w{i}", "bad" if i % 2 else "good") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = mixing.mix_documents(docs, docs, {"good": 0.97, "bad": 0.03}).collect()
    bad = [r for r in got if r.domain == "bad"]
    assert all(abs(r.rate - 0.03 / 0.97) < 0.003 for r in bad)
    assert 15 <= sum(r.copies for r in bad) <= 50
    assert all(r.copies == 1 for r in got if r.domain == "good")
