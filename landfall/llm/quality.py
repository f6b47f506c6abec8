"""Quality rules for texts: fixed counts and the divergence from natural language.

The fixed rules reject texts that are short or repeat themselves.  The others
compare two histograms of a text with those of its language, by the
Jensen-Shannon distance (0: equal, 1: nothing in common): the kinds of
characters, and how often the language's most common words occur.  Tables,
lists of codes and word salad use other characters than prose, or lack its
small words.  A short text can't match any histogram well by chance alone, so
each comparison has a least length and isn't made below it.

The references are counted over all documents of a language.  Languages with
at least 1 in ``1 / LANGUAGE_SHARE`` documents have their own, so there are
never more than that; all others, and documents without a language, are
compared with the documents of all languages together.

Everything runs in Spark's own expressions.  Words are counted with partial
sums before the shuffle and texts aren't shuffled at all.

Defined results: a null or empty text has no words and fails the fixed rules;
texts of any length are read whole; rows with equal ids are judged one by one;
words that occur equally often are ranked by code point; extra columns are
ignored, and those in ``carry`` may not have the name of a result column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.store import materialize

#: Runs of white space between words.
BLANKS = r"[ \t-\r]+"

#: Fewest words, and the largest share of words in repeated windows, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Words in a window that is looked for again in the same text.
WINDOW = 3

#: Kinds of characters in words; what is left over is the last kind.
CLASSES = ("[a-z]+", "[A-Z]+", "[0-9]+", "[^\\x00-\\x7F]+", "[.,;:!?'\"()-]+")

#: Most common words of a language that are compared.
COMMON_WORDS = 20

#: What separates the words that are compared.
BETWEEN = "[.,;:!?'\"() \t-\r]+"

#: Least share of all documents for a language to have its own reference.
LANGUAGE_SHARE = 0.001

#: Least length of a text, in characters of words and in words, for each comparison.
LEAST_CHARACTERS, LEAST_COMPARED_WORDS = 200, 50

#: Largest distances of natural text.
CLASS_DISTANCE, WORD_DISTANCE = 0.25, 0.4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text has twice or more."""
    windows = F.size(tokens) - (WINDOW - 1)

    def hashes(w: Column) -> Column:
        """One hash for each window, chained from those of its words."""
        chained = w
        for k in range(1, WINDOW):
            chained = F.zip_with(chained, F.slice(w, k + 1, F.size(w)), lambda a, b: F.xxhash64(a, b))
        return F.slice(chained, 1, windows)

    def starts(found: Column) -> Column:
        """Places of repeated windows in order: equal windows are neighbours once sorted."""
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = _let(ordered, lambda s: F.zip_with(
            s, F.slice(s, 2, windows), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
        ))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))

    def covered(at: Column) -> Column:
        """Words in the windows, where overlapping ones count once."""
        steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(p - F.get(at, k - 1), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(found: Column) -> Column:
        unique = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(unique, F.lit(0)).otherwise(_let(starts(found), covered))

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(windows < 1, F.lit(0)).otherwise(_let(_let(hashed, hashes), count)).cast("long")


def class_counts(text: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    """Characters of each kind outside white space; every step looks only at what is left."""

    def counts(rest: Column, left: tuple[str, ...]) -> Column:
        if not left:
            return F.array(F.length(rest).cast("long"))

        def counted(after: Column) -> Column:
            # White space goes after the largest kind, when little is left to search.
            more = counts(after, left[1:]) if left is not classes else _let(
                F.regexp_replace(after, BLANKS, ""), lambda solid: counts(solid, left[1:])
            )
            return F.concat(F.array((F.length(rest) - F.length(after)).cast("long")), more)

        return _let(F.regexp_replace(rest, left[0], ""), counted)

    return counts(F.coalesce(text, F.lit("")), classes)


def spaced(text: Column) -> Column:
    """A text in lower case without punctuation, with two spaces before and after each word."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), BETWEEN, "  ")


def common_counts(text: Column, common: Column) -> Column:
    """How often each of the ``common`` words occurs, then how many words are none of them."""

    def times(t: Column, piece: Column) -> Column:
        """Occurrences of a piece of text, which never overlap."""
        return ((F.octet_length(t) - F.octet_length(F.replace(t, piece, F.lit("")))) / F.octet_length(piece)).cast("long")

    def counts(t: Column) -> Column:
        found = F.transform(common, lambda w: times(t, F.concat(F.lit(" "), w, F.lit(" "))))
        total = times(t, F.lit("  ")) - 1
        return _let(found, lambda n: F.concat(n, F.array(total - F.aggregate(n, F.lit(0).cast("long"), lambda a, b: a + b))))

    return _let(spaced(text), counts)


def jensen_shannon(a: Column, b: Column) -> Column:
    """Distance between two histograms of counts, from 0 to 1; 0 if one is empty."""

    def shares(counts: Column) -> Column:
        def divided(n: Column) -> Column:
            total = F.aggregate(n, F.lit(0.0), lambda s, x: s + x)
            return _let(total, lambda t: F.transform(n, lambda x: F.try_divide(x.cast("double"), t)))

        return _let(counts, divided)

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(shares(a), shares(b), lambda x, y: (part(x, y) + part(y, x)) / 2)
    total = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
    # Without counts there are no shares, and the total is null.
    return _let(total, lambda t: F.when(t.isNull() | (t <= 0), F.lit(0.0)).otherwise(F.sqrt(F.least(t, F.lit(1.0)))))


def _language(docs: DataFrame, lang_col: str) -> Column:
    """The language whose reference a document is compared with; null for that of all languages."""
    counts = docs.groupBy(F.col(lang_col).cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") >= LANGUAGE_SHARE * F.sum("n").over(Window.partitionBy(F.lit(0)))
    # One row for each language; at most 1 / LANGUAGE_SHARE of them pass.
    known = [r.lang for r in counts.select("lang", share.alias("own")).where("own and lang is not null").collect()]
    lang = F.col(lang_col).cast("string")
    return F.when(lang.isin(known), lang) if known else F.lit(None).cast("string")


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, common, word_counts, class_counts): what texts of each language look like.

    The row without a language describes all documents.
    """
    texts = docs.select(_language(docs, lang_col).alias("lang"), F.col(text_col).alias("text"))
    everywhere = F.explode(F.array_distinct(F.array("lang", F.lit(None).cast("string")))).alias("lang")

    found = texts.select("lang", F.explode(F.split(F.trim(spaced(F.col("text"))), "  ")).alias("word")).where("word <> ''")
    counted = materialize(found.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    plain = counted.select(everywhere, "word", "n").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = plain.select("lang", "word", "n", rank.alias("rank")).where(F.col("rank") <= COMMON_WORDS)
    ranked = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    total = counted.select(everywhere, "n").groupBy("lang").agg(F.sum("n").alias("total"))

    kinds = len(CLASSES) + 1
    sums = [F.sum(F.get("c", F.lit(k))).alias(f"c{k}") for k in range(kinds)]
    kept = texts.select("lang", class_counts(F.col("text")).alias("c")).groupBy("lang").agg(*sums)
    classes = kept.select(everywhere, *[f"c{k}" for k in range(kinds)]).groupBy("lang").agg(
        F.array(*[F.sum(f"c{k}") for k in range(kinds)]).alias("class_counts")
    )

    # From here on there is one row for each language.
    for table in (total, classes):
        other = table.withColumnRenamed("lang", "_lang")
        ranked = ranked.join(F.broadcast(other), F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
    others = F.col("total") - F.aggregate("top.n", F.lit(0).cast("long"), lambda x, y: x + y)
    return ranked.select(
        "lang", F.col("top.word").alias("common"), F.concat("top.n", F.array(others)).alias("word_counts"), "class_counts"
    )


RESULTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "class_distance", "word_distance", "base_failed", "kept",
)


def quality(docs: DataFrame, carry: list[str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The columns ``carry`` with the counts, distances and verdict of each text."""
    # A few hundred rows at most, needed whole by every task.
    references = F.broadcast(materialize(language_references(docs, text_col, lang_col)))
    held = [f"_c{i}" for i in range(len(carry))]
    rows = docs.select(
        *[F.col(c).alias(n) for c, n in zip(carry, held)],
        _language(docs, lang_col).alias("_lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    )
    split = rows.join(references, F.col("_lang").eqNullSafe(F.col("lang")), "left")
    split = split.withColumn("_words", words(F.col("_text"))).withColumn("_classes", class_counts(F.col("_text")))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\v\f\r")) != "")
    counted = split.select(
        *held,
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_classes", F.lit(0).cast("long"), lambda a, b: a + b).alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        jensen_shannon(F.col("_classes"), F.col("class_counts")).alias("class_distance"),
        jensen_shannon(common_counts(F.col("_text"), F.col("common")), F.col("word_counts")).alias("word_distance"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    unlike = [
        (F.col("word_chars") >= LEAST_CHARACTERS) & (F.col("class_distance") > CLASS_DISTANCE),
        (F.col("n_words") >= LEAST_COMPARED_WORDS) & (F.col("word_distance") > WORD_DISTANCE),
    ]
    judged = counted.withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~reduce(Column.__or__, unlike))
    return judged.select(*[F.col(n).alias(c) for c, n in zip(carry, held)], *RESULTS)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality(spark.read.parquet(f"{base_dir}/documents.parquet"), ["doc_id"])
