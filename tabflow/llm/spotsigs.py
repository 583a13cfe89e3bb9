"""SpotSigs document fingerprints: chains of content words that follow common words.

Running text is full of common words; menus, tables and boilerplate are not. Each common
word (anchor) starts a chain of the next content words, and the set of a text's chains is
its fingerprint. Everything is a column expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
ANCHORS = ("the of and to a in is that it for was on with as be by at are this from or an "
           "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als "
           "de la le et les en des un du une que est pour par dans avec qui pas sur au "
           "el y los las se del por con no una su para es al lo").split()
CHAIN = 2
#: Signs before or after a word, or on their own.
SIGNS = r"(?<!\S)[^\p{L}\p{M}\p{N}\s]++|(?<![^\p{L}\p{M}\p{N}\s])[^\p{L}\p{M}\p{N}\s]++(?!\S)"


def one_of(words: Sequence[str]) -> str:
    """A pattern for any of the words that shares their common beginnings, so a word that is
    none of them fails at its first letters."""
    tails: dict[str, list[str]] = {}
    for w in sorted(set(words)):
        tails.setdefault(w[:1], []).append(w[1:])
    end = "" in tails and len(tails) > 1
    branches = [re.escape(k) + (one_of(v) if v != [""] else "") for k, v in tails.items() if k]
    return f"(?:{'|'.join(branches)}){'?' * end}+".removesuffix("+") + "+" * end


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once: it becomes the element of an array."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, anchors: Sequence[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted distinct 64-bit hashes of a text's chains; case and signs around words are ignored.

    A text without a full chain has its groups of ``chain`` consecutive words as signatures,
    or its only ones if it has fewer; a null or empty text has none.
    """
    common = rf"{one_of(anchors)}(?=\s)"
    content = rf"(?:{common}\s+)*+\S++"
    found = rf"(?<!\S){common}(?=\s+({content}(?:\s+{content}){{{chain - 1}}}))"
    group = rf"(?<!\S)(?=(\S++(?:\s\S++){{{chain - 1}}}))"
    lowered = F.lower(F.coalesce(text, F.lit("")))
    bare = F.trim(F.regexp_replace(F.regexp_replace(lowered, SIGNS, ""), r"\s+", " "))
    whole = F.when(lowered == "", F.array().cast("array<string>")).otherwise(F.array(lowered))

    def first_found(t: Column) -> Column:
        groups = F.regexp_extract_all(t, F.lit(group), F.lit(1))
        if_none = F.when(t == "", whole).when(F.size(groups) > 0, groups).otherwise(F.array(t))
        return bind(F.regexp_extract_all(t, F.lit(found), F.lit(1)),
                    lambda c: F.when(F.size(c) > 0, F.transform(c, lambda x: F.regexp_replace(x, rf"(?<!\S){common}\s+", "")))
                    .otherwise(if_none))
    return F.array_sort(F.array_distinct(F.transform(bind(bare, first_found), lambda c: F.xxhash64(c))))


def fingerprint(sigs: Column) -> Column:
    """A signature set as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sigs, lambda s: F.hex(s)), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike.

    Where the sizes alone rule out ``at_least``, the sets are not compared and the result is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small == 0, 0.0)
            .when(small < at_least * large, 0.0)
            .otherwise(both / (F.size(a) + F.size(b) - both)))


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "signatures") -> DataFrame:
    return docs.withColumn(out, signatures(F.col(text)))
