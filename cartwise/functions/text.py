"""Tokenisation and text normalisation as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filler words deleted (case-sensitively, whole words) from ingredient text.
INGREDIENT_NOISE_WORDS = ("fresh", "no", "preservatives", "added", "natural", "vary", "product", "by")

# Stop words dropped from ingredient tokens before forming n-grams.
INGREDIENT_STOP_WORDS = ("ingredients", "contains", "water", "and", "with",
                         "products", "daily", "catch", "added", "100")

# Characters kept by health-text normalisation besides a-z, 0-9 and space.
FRENCH_LETTERS = "àâäéèêëîïôùûüç"

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def clean_ingredients(text: Column) -> Column:
    """Null as empty, filler words deleted (case-sensitive), then stripped."""
    words = "|".join(INGREDIENT_NOISE_WORDS)
    removed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?U)\b({words})\b", "")
    return F.regexp_replace(removed, r"(?U)^\s+|\s+$", "")


def word_tokens(text: Column, stop_words: tuple = ()) -> Column:
    """Lowercased runs of two or more Unicode word characters, minus stop words."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if stop_words:
        stops = F.array(*[F.lit(w) for w in stop_words])
        toks = F.filter(toks, lambda t: ~F.array_contains(stops, t))
    return toks


def with_bigrams(tokens: Column) -> Column:
    """Unigrams followed by each adjacent pair joined by one space."""
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    return F.concat(tokens, F.filter(pairs, lambda p: p.isNotNull()))


def normalize_raw(text: Column) -> Column:
    """Lowercase and turn every character outside a-z, 0-9, space and French letters into a space."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_replace(lowered, f"[^a-z0-9 {FRENCH_LETTERS}]", " ")


def split_words(text: Column) -> Column:
    """Whitespace split without empty pieces."""
    return F.filter(F.split(text, " +"), lambda t: t != "")
