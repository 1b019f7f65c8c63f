"""TF-IDF vocabularies, sparse unit vectors and cosine similarity.

Vectors are long tables ``(id, term, weight)``: only non-zero entries are
stored.  Because the vocabulary is capped (``max_features``), a vector can
also be laid out densely as an array indexed by term position; dot products
between two dense arrays then need no join on the term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.text import (INGREDIENT_STOP_WORDS, clean_ingredients, with_bigrams,
                                     word_tokens)
from cartwise.operators.pairs import dot_products

CONTENT_MAX_FEATURES = 100
HEALTH_MAX_FEATURES = 200
PROFILING_MAX_FEATURES = 15
MIN_DF = 2
SIM_DECIMALS = 9
#: Rows of one term that are joined in one task.
POSTINGS = 2000


def content_terms(catalog: DataFrame) -> DataFrame:
    """Ingredient documents of the catalog: ``(product_id, terms)`` with uni- and bigrams."""
    toks = word_tokens(clean_ingredients(F.col("ingredients")), INGREDIENT_STOP_WORDS)
    return catalog.select(F.col("product_id").alias("doc_id"), with_bigrams(toks).alias("terms"))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, term, c)`` occurrence counts, c > 0."""
    return (docs.select("doc_id", F.explode("terms").alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("c")))


def tfidf_fit(docs: DataFrame, max_features: int, min_df: int = MIN_DF) -> DataFrame:
    """Vocabulary ``(term, df, total_count, idf)`` over ``docs(doc_id, terms)``.

    Keeps terms in at least ``min_df`` documents, then the ``max_features``
    with the largest total count (ties by term).  ``idf = ln((1+N)/(1+df)) + 1``
    with N counting every document, empty ones included.  The vocabulary is
    bounded by ``max_features`` rows.
    """
    counts = term_counts(docs)
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                       F.sum("c").cast("bigint").alias("total_count"))
    kept = (stats.where(F.col("df") >= min_df)
            .orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(max_features))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    idf = F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return (kept.crossJoin(F.broadcast(n_docs))  # one-row table
            .select("term", F.col("df").cast("bigint").alias("df"), "total_count", idf.alias("idf")))


def tfidf_transform(docs: DataFrame, vocab: DataFrame, sublinear: bool = True) -> DataFrame:
    """Unit-length vectors ``(doc_id, term, weight)`` under a frozen vocabulary.

    ``raw = (1 + ln c) * idf`` (or ``c * idf``), divided by the document's
    Euclidean norm.  The vocabulary side is bounded by ``max_features``.
    """
    counts = term_counts(docs).join(F.broadcast(vocab.select("term", "idf")), "term")
    tf = (F.lit(1.0) + F.log(F.col("c"))) if sublinear else F.col("c").cast("double")
    raw = counts.select("doc_id", "term", (tf * F.col("idf")).alias("raw"))
    norms = raw.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "doc_id").select("doc_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))


def content_vocabulary(catalog: DataFrame) -> DataFrame:
    return tfidf_fit(content_terms(catalog), CONTENT_MAX_FEATURES)


def content_vectors(catalog: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """``(product_id, term, weight)`` ingredient vectors of the catalog."""
    docs = content_terms(catalog)
    vocab = tfidf_fit(docs, CONTENT_MAX_FEATURES) if vocab is None else vocab
    return tfidf_transform(docs, vocab).withColumnRenamed("doc_id", "product_id")


def term_positions(vocab: DataFrame) -> DataFrame:
    """Position 0..V-1 of each vocabulary term (a bounded, small table)."""
    return vocab.select("term", (F.row_number().over(Window.orderBy("term")) - 1).alias("pos"))


def dense_vectors(vectors: DataFrame, vocab: DataFrame, key: str = "product_id") -> DataFrame:
    """``(key, vec)`` with ``vec`` an array of vocabulary size (zeros filled)."""
    pos = term_positions(vocab)
    size = vocab.agg(F.count(F.lit(1)).alias("v"))
    entries = (vectors.join(F.broadcast(pos), "term")
               .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("pos", "weight"))).alias("m")))
    return (entries.crossJoin(F.broadcast(size))  # one-row table
            .select(key, F.transform(F.sequence(F.lit(0), F.col("v") - 1),
                                     lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)))
                    .alias("vec")))


def dot(a: F.Column, b: F.Column) -> F.Column:
    """Dot product of two equal-length arrays; null when either is missing."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def deal_postings(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``left_part`` and ``right_part``, so that they can be joined by term without hot keys.

    The rows of a term are dealt into parts of about ``POSTINGS`` rows, and each part of
    one side meets each part of the other.  A term that every product has is thus
    spread over as many tasks as its pairs need.
    """
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("term").agg(F.ceil(F.count(F.lit(1)) / POSTINGS).alias(name))

    sizes = F.broadcast(parts(left, "lefts").join(parts(right, "rights"), "term"))  # one row per vocabulary term

    def dealt(side: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.col(other_parts) - 1)
        return (side.join(sizes, "term").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_parts)))
                .withColumn(other, F.explode(every)).drop("lefts", "rights"))

    return (dealt(left, "left_part", "lefts", "right_part", "rights"),
            dealt(right, "right_part", "rights", "left_part", "lefts"))


def pair_similarity(left: DataFrame, right: DataFrame, left_key: str, right_key: str, name: str = "sim") -> DataFrame:
    """Dot product of every left and right vector that share a term: the cosine if both are unit vectors.

    ``left`` and ``right`` are long tables of ``left_key`` or ``right_key``, ``term`` and ``weight``.
    """
    lv, rv = deal_postings(left.select(F.col(left_key).alias("id"), "term", F.col("weight").alias("wl")),
                           right.select(F.col(right_key).alias("id"), "term", F.col("weight").alias("wr")))
    pairs = lv.withColumnRenamed("id", left_key).join(rv.withColumnRenamed("id", right_key), ["term", "left_part", "right_part"])
    return pairs.groupBy(left_key, right_key).agg(F.sum(F.col("wl") * F.col("wr")).alias(name))


def item_similarity(vectors: DataFrame, train_products: DataFrame) -> DataFrame:
    """Sparse edges ``(product_a < product_b, sim)`` among train products."""
    v = vectors.join(train_products.select("product_id").distinct(), "product_id", "left_semi")
    terms = v.select("term").distinct()
    dense = dense_vectors(v, terms)
    return dot_products(dense.withColumnRenamed("product_id", "product_a"), "product_a",
                        dense.withColumnRenamed("product_id", "product_b"), "product_b", terms.count(), "sim", ordered=True)


def extend_similarity(vectors: DataFrame, catalog: DataFrame, train_products: DataFrame) -> DataFrame:
    """Edges for catalog products absent from train, without refitting:
    ``(x, x, 1.0)`` for each new product and ``(x, t, sim)`` to every train
    product t sharing a term."""
    train_ids = train_products.select("product_id").distinct()
    new_ids = catalog.select("product_id").join(train_ids, "product_id", "left_anti")
    new_v = vectors.join(new_ids, "product_id", "left_semi")
    train_v = vectors.join(train_ids, "product_id", "left_semi")
    cross = pair_similarity(new_v.withColumnRenamed("product_id", "new_id"),
                            train_v.withColumnRenamed("product_id", "other_id"), "new_id", "other_id")
    selves = new_ids.select(F.col("product_id").alias("new_id"), F.col("product_id").alias("other_id"),
                            F.lit(1.0).alias("sim"))
    return selves.unionByName(cross)


def user_centroids(purchases: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean of each user's distinct purchased product vectors ``(user_id, term, weight)``;
    products without a vector count in the divisor."""
    p = purchases.select("user_id", "product_id").distinct()
    n = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_p"))
    sums = (p.join(vectors, "product_id").groupBy("user_id", "term")
            .agg(F.sum("weight").alias("w")))
    return sums.join(n, "user_id").select("user_id", "term", (F.col("w") / F.col("n_p")).alias("weight"))


def top_tfidf_terms(products: DataFrame, k: int = PROFILING_MAX_FEATURES) -> DataFrame:
    """Unigram terms ranked by mean TF-IDF weight over every product row."""
    text = clean_ingredients(F.lower(F.col("ingredients")))
    docs = products.select(F.col("id").alias("doc_id"),
                           word_tokens(text, INGREDIENT_STOP_WORDS).alias("terms"))
    vocab = tfidf_fit(docs, k)
    vec = tfidf_transform(docs, vocab, sublinear=False)
    n = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    means = (vocab.select("term").join(vec.groupBy("term").agg(F.sum("weight").alias("tot")), "term", "left")
             .crossJoin(F.broadcast(n))  # one-row table
             .select("term", (F.coalesce("tot", F.lit(0.0)) / F.col("n_docs")).alias("mean_weight")))
    w = Window.orderBy(F.col("mean_weight").desc(), F.col("term").asc())
    return means.select(F.row_number().over(w).cast("int").alias("rank"), "term", "mean_weight")
