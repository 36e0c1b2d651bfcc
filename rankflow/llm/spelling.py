"""Spelling variants: words one letter apart, each led back to the most frequent form.

A word is seen as the set of its letters, the first ``a`` and the second
``a`` being different members. One inserted, deleted or replaced letter
changes at most two members. To find all such pairs without comparing every
word with every other, the possible members are dealt into parts, and a word
gets one signature for each way to leave out as many parts as can differ.
Words that are near share a signature for certain; an equality join on the
signatures finds them, and their edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from operator import xor

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.common import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_LETTERS = r"[^a-zÀ-ÿ]+"
# Members of two letter sets that one changed letter makes differ.
DIFFERENT = 2


def text_words(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, word``: a row for every run of Latin letters in every text, with A-Z in lower case.

    Null and empty texts have none; repeated rows are read as often as they stand.
    """
    words = F.split(F.translate(F.col(text_column), UPPER, LOWER), NO_LETTERS)
    return docs.select(F.col(id_column).alias("id"), F.explode(words).alias("word")).where("word != ''")


def kept_parts(first: int, second: int) -> list[tuple[int, ...]]:
    """The parts behind each signature.

    Members are dealt into ``first`` groups of ``second`` parts. In at least
    one group only ``spare`` members or fewer differ, so leaving out any
    ``spare`` of its parts leaves equal ones.
    """
    spare = math.ceil((DIFFERENT + 1) / first) - 1
    if not 0 <= spare < second:
        raise ValueError("too few parts")
    return [tuple(p for p in range(g * second, (g + 1) * second) if p not in left)
            for g in range(first) for left in combinations(range(g * second, (g + 1) * second), spare)]


@lru_cache(maxsize=1 << 14)
def member(letter: str, nth: int) -> int:
    """The n-th of equal letters, as 63 bits."""
    return xxhash.xxh64_intdigest(letter, seed=nth) >> 1


def signatures(word: str, first: int, second: int) -> tuple[list[int], int]:
    """One hash for every entry of ``kept_parts``, and 63 bits of which each member turns one.

    Letter sets differ in at least as many members as these bits do.
    """
    parts, bits, seen = [0] * (first * second), 0, {}
    for letter in word:
        seen[letter] = nth = seen.get(letter, 0) + 1
        m = member(letter, nth)
        parts[m % len(parts)] ^= m
        bits ^= 1 << (m >> 8) % 63
    return [reduce(xor, (parts[p] for p in kept), 0) for kept in kept_parts(first, second)], bits


def signed_words(counts: DataFrame, first: int, second: int, end: int) -> DataFrame:
    """``which, signature, word, n, bits``: every word of ``counts`` under all its signatures.

    A change leaves the first ``end`` letters as they are or the last, so each
    signature stands once together with either.
    """

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for word, n in zip(b["word"], b["n"], strict=True):
                kept, bits = signatures(word, first, second)
                ends = [xxhash.xxh64_intdigest(e) >> 1 for e in (word[:end], word[-end:])]
                rows += [(2 * i + j, k ^ e, word, n, bits) for i, k in enumerate(kept) for j, e in enumerate(ends)]
            yield pd.DataFrame(rows, columns=["which", "signature", "word", "n", "bits"])

    return counts.repartition("word").mapInPandas(signed, "which int, signature bigint, word string, n bigint, "
                                                          "bits bigint")


def near_words(counts: DataFrame, least_letters: int, first: int = 1, second: int = 4) -> DataFrame:
    """``word, n, near, near_n``: every pair of words of ``counts`` (``word, n``) one letter apart, both ways round.

    Words have ``least_letters`` letters or more.
    """
    # Written, so that Spark knows how many there are.
    words = written(signed_words(counts, first, second, least_letters // 2), "signatures")
    other = words.select("which", "signature", F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.col("bits").alias("near_bits"))
    # Most pairs that share a signature differ elsewhere too, and a count of bits tells.
    few = F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= DIFFERENT
    near = F.when(few & (F.col("word") < F.col("near")), F.levenshtein("word", "near", 1) == 1)
    pairs = (words.join(other.hint("merge"), ["which", "signature"]).where(F.coalesce(near, F.lit(False)))
             .select("word", "n", "near", "near_n").distinct())
    ways = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                            F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """``word, root`` for ``word, form``: where the forms lead, for chains of at most ``most`` steps."""
    found = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(max(0, most - 1).bit_length()):  # each pass doubles the steps taken
        onward = found.select(F.col("word").alias("at"), F.col("root").alias("next"))
        found = found.join(onward, F.col("root") == F.col("at")).select("word", F.col("next").alias("root"))
    return found


def spelling_variants(words: DataFrame, *, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word among the rows of ``words`` (``word``).

    ``n`` counts a word and ``n_near`` the words one letter apart. Its form is
    the most frequent of these (ties: the first in code-point order), if it
    occurs at least ``times`` as often; the root is where the forms lead. A
    word without a form is its own root. Shorter and rarer words and null are
    left out; an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = written(words.where(F.length("word") >= least_letters).groupBy("word")
                     .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    nearest = near_words(counts, least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = -F.col("best.less") >= times * F.col("n")
    forms = written(counts.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    # Every step multiplies the count by `times` at least.
    largest = forms.agg(F.max("n")).first()[0] or least_count
    steps = 0
    while largest >= least_count * times ** (steps + 1):
        steps += 1
    return forms.join(roots(forms, steps), "word").select("word", "form", "root", "n", "n_near", "form_n")
