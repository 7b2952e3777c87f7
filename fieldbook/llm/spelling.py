"""Group spelling variants: rare words with their common near-twins, one letter apart.

Words are near if one is the other with exactly one letter inserted, deleted or replaced.
Near words are found by asymmetric chunks.  The longer word is cut into two disjoint halves;
one edit leaves one half whole, and the shorter word then holds that half at the same place
or one place aside.  The damaged half has an undamaged half in turn, so the join asks for that
quarter as well.  Only words that differ within one quarter meet, and each meeting is verified.

A letter is a code point, and words compare in code-point order.  NULL words are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import cut_lineage

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Latin letters with their accents.
LETTERS = "([A-Za-zÀ-ÿ]+)"
#: The shortest words that can be cut into quarters.
SHORTEST = 4


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in ``text``, A-Z lower-cased, as often as it occurs."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text"), F.lit(LETTERS), F.lit(1))).alias("word"))
    return runs.withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def three_quarters(word: Column, length: Column) -> Column:
    """What is left of a word of ``length`` letters after an edit in each of its quarters; a shorter word counts from both ends."""
    half = F.floor(length / 2).cast("int")
    first, third = F.floor(half / 2).cast("int"), half + F.floor((length - half) / 2).cast("int")
    quarters = [(F.lit(0), first), (first, half), (half, third), (third, length)]
    return F.array(*[F.struct(F.lit(i).alias("quarter"), F.left(word, a).alias("head"), F.right(word, length - b).alias("tail")) for i, (a, b) in enumerate(quarters)])


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of near words among ``counts`` (word, n), once in each direction: word, n, near, near_n."""
    length = F.char_length("word")
    longer = counts.select("word", "n", length.alias("length"), F.explode(three_quarters(F.col("word"), length)).alias("kept"))
    lengths = counts.withColumn("length", F.explode(F.array(length, length + 1)))
    shorter = lengths.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "length", F.explode(three_quarters(F.col("word"), F.col("length"))).alias("kept"))
    once = (F.char_length("near") < F.col("length")) | (F.col("near") < F.col("word"))
    pairs = longer.join(shorter, ["length", "kept"]).where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = cut_lineage(pairs.select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``forms`` (word, form) ends; each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group ``words`` (word, one row for each occurrence) by spelling.

    Takes part: distinct words of ``min_letters`` letters or more, 4 at least, that occur ``min_count`` times.
    Returns word; form, its most frequent near word (ties: the first), if that is at least ``ratio``
    times as frequent, else NULL; root, the last word on the way from form to form; n, n_near (its near words) and form_n.
    """
    if min_letters < SHORTEST:
        raise ValueError(f"words of fewer than {SHORTEST} letters have no quarters")
    counts = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = cut_lineage(counts, "word-counts")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = counts.join(best, "word", "left").withColumn("is_form", -F.col("best.order") >= ratio * F.col("n"))
    found = found.select("word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(F.col("is_form"), -F.col("best.order")).alias("form_n"))
    found = cut_lineage(found, "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
