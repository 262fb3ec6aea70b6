"""Rule-based text quality: counts, repetition, and divergence from how a language is normally written.

A document fails the base rules when it has under ``min_words`` words or when
over ``max_repeat_pct`` percent of its words lie in repeated word windows. The
others are judged by the Jensen-Shannon distance between their histograms (of
character classes, and of each language's most common words) and those of the
languages, learned from the texts of the same table that pass the base rules.
They also fail when they have far fewer common words than those languages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import read_table, stored

# White space that separates words, as a regex class.
_SPACE = r"[\x20\x09-\x0D]+"

# Words of a window whose repetition counts, and the doublings that lead to it.
REPEAT_WINDOW = 8
_WINDOW_STEPS = (1, 2, 4)

# Very common function words of each language that a reference is learned for.
COMMON_WORDS = {
    "de": ["als", "auch", "auf", "das", "dem", "den", "der", "die", "ein", "in", "ist", "mit", "nicht", "und", "von", "zu"],
    "en": ["a", "and", "are", "as", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "to", "was"],
    "es": ["con", "de", "del", "el", "en", "es", "la", "las", "los", "no", "para", "por", "que", "se", "un", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une"],
}

# Character classes counted after lower-case ASCII letters were taken out, in this order.
CLASSES = ["[A-Z]+", "[0-9]+", _SPACE, "[.,;:!?'\"()-]+", r"[\x21-\x7E&&[^A-Za-z0-9.,;:!?'\"()-]]+"]


def _taken_out(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _covered(hashes: Column) -> Column:
    """Words that lie in windows whose hash occurs twice or more."""
    # Equal hashes stand beside each other once sorted; their positions, sorted again, give the covered length.
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.lit(None).cast("struct<h:bigint,i:int>")
    beside = F.arrays_zip(
        ordered.alias("x"), F.concat(F.array(none), ordered).alias("before"), F.slice(ordered, 2, F.size(hashes)).alias("after")
    )
    twice = F.filter(beside, lambda z: (z["x"]["h"] == z["before"]["h"]) | (z["x"]["h"] == z["after"]["h"]))
    starts = F.sort_array(F.transform(twice, lambda z: z["x"]["i"]))
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(hashes)), lambda a, b: F.coalesce(F.least(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    class_counts and common_counts (one number per common word, languages and words in order).

    A null text counts as empty: all counts are 0.
    """
    vocabulary = sorted({w for words in COMMON_WORDS.values() for w in words})
    written = vocabulary + [w.capitalize() for w in vocabulary]
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({"_body": body, "_words": F.array_remove(F.split(body, _SPACE), "")})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_hashes": F.col("_words"),
        "_lines": F.filter(F.split("_body", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "_rest": F.regexp_replace("_body", "[a-z]+", ""),
        # The vocabulary itself is added once, so each word has a place in the sorted array.
        "_common": F.sort_array(F.concat(
            F.transform(F.filter("_words", lambda w: w.isin(written)), F.lower),
            F.array(*map(F.lit, vocabulary)), F.array(F.lit("\U0010FFFF")))),
    })
    # Hashes of 2, 4 and 8 words in a row, each from two of the hashes before.
    for step in _WINDOW_STEPS:
        out = out.withColumn("_hashes", _joined(F.col("_hashes"), step))
    whole = F.greatest(F.lit(0), F.size("_words") - (REPEAT_WINDOW - 1))
    out = out.withColumn("_windows", F.slice("_hashes", F.lit(1), whole))
    places = [F.array_position("_common", w) for w in [*vocabulary, "\U0010FFFF"]]
    out = out.withColumns({
        "_places": F.array(*places),
        "_classes": F.array(*[_taken_out(F.col("_rest"), c) for c in CLASSES]),
    })
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumns({
        "word_chars": (F.length("_body") - F.element_at("_classes", 3)).cast("long"),
        "n_symbols": _taken_out(F.col("_rest"), "[#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(repeated, _covered(F.col("_windows"))).otherwise(F.lit(0)).cast("long"),
        # Lower-case ASCII letters first, every other character (accented letters and the like) last.
        "class_counts": F.concat(
            F.array(F.length("_body") - F.length("_rest")), F.col("_classes"),
            F.array(F.length("_rest") - F.aggregate("_classes", F.lit(0), lambda a, x: a + x))).cast("array<bigint>"),
        "common_counts": F.zip_with(
            F.slice("_places", 1, len(vocabulary)), F.slice("_places", 2, len(vocabulary)), lambda a, b: b - a - 1),
    })
    return out.drop("_body", "_words", "_hashes", "_windows", "_lines", "_rest", "_common", "_places", "_classes")


def language_references(counts: DataFrame, lang: str = "lang") -> dict[str, tuple[list[int], list[int]]]:
    """Total class counts and common-word counts of each language of ``COMMON_WORDS``.

    One row per language reaches the driver. A language without text has no reference.
    """
    n_classes, n_common = len(CLASSES) + 2, len({w for words in COMMON_WORDS.values() for w in words})
    sums = [F.sum(F.col("class_counts")[i]).alias(f"c{i}") for i in range(n_classes)]
    sums += [F.sum(F.col("common_counts")[i]).alias(f"w{i}") for i in range(n_common)]
    rows = counts.where(F.col(lang).isin(list(COMMON_WORDS))).groupBy(lang).agg(F.sum("n_words").alias("n"), *sums).collect()
    return {
        r[lang]: ([r[f"c{i}"] for i in range(n_classes)], _with_others([r[f"w{i}"] for i in range(n_common)], r["n"]))
        for r in rows if r["n"]
    }


def _with_others(common: list[int], n_words: int) -> list[int]:
    return [*common, n_words - sum(common)]


def _js_distance(p: Column, reference: list[int]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a distribution column and reference counts."""
    total = float(sum(reference)) or 1.0
    q = F.array(*[F.lit(x / total) for x in reference])

    def term(a: Column, b: Column) -> Column:
        m = (a + b) / 2
        part = lambda x: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
        return (part(a) + part(b)) / 2

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, term), F.lit(0.0), lambda t, x: t + x)))


def _shares(counts: Column) -> Column:
    total = F.greatest(F.lit(1).cast("long"), F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x))
    return F.transform(counts, lambda x: x / total)


def judge_rows(
    docs: DataFrame, text: str = "text", lang: str = "lang", carry: Sequence[str] | None = None, *, min_words: int = 20,
    max_repeat_pct: int = 30, max_class_distance: float = 0.3, max_common_distance: float = 0.45, min_common_words: int = 50,
) -> DataFrame:
    """Each row of ``docs`` as a struct column ``row`` of its columns ``carry`` (all by default), with the counts, ``class_distance``,
    ``common_distance``, ``base_failed`` and ``kept``.

    A distance is the smallest over the languages, so a missing or wrong ``lang``
    does no harm. Common words decide only from ``min_common_words`` words on:
    shorter texts may lack them by chance. A text without any is no further from
    a language than a short clean one, so their number counts besides the
    distance: it must reach half of what the language with the fewest would
    have, less the square root of that whole number for chance. Null and empty
    texts fail the base rules. Repeated rows are judged each; an empty table
    gives an empty result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = stored(text_counts(rows).drop("text"), "text_counts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    # What the base rules reject shows nothing of how a language is written.
    references = language_references(counts.where(~failed))
    n_common = F.aggregate("common_counts", F.lit(0).cast("long"), lambda a, x: a + x)
    common = F.concat("common_counts", F.array(F.col("n_words") - n_common))
    out = counts.withColumns({"class_shares": _shares(F.col("class_counts")), "common_shares": _shares(common)})

    def nearest(shares: str, i: int) -> Column:
        return F.array_min(F.array(*[_js_distance(F.col(shares), r[i]) for r in references.values()])) if references else F.lit(0.0)

    out = out.withColumns({"class_distance": nearest("class_shares", 0), "common_distance": nearest("common_shares", 1)})
    expected = F.col("n_words") * min((sum(r[1][:-1]) / sum(r[1]) for r in references.values()), default=0.0)
    enough = n_common >= expected / 2 - F.sqrt(expected)
    normal = (F.col("class_distance") <= max_class_distance) & (
        (F.col("common_distance") <= max_common_distance) & enough | (F.col("n_words") < min_common_words))
    return out.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "common_distance",
        failed.alias("base_failed"), (~failed & normal).alias("kept"))


def keep_good(docs: DataFrame, **rules) -> DataFrame:
    """The rows of ``docs`` that pass :func:`judge_rows`, with all their columns."""
    return judge_rows(docs, **rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_rows(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", *judged.columns[1:])
