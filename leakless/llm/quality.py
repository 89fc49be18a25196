"""Document quality from rules and from how far a text's make-up diverges from its language's.

Everything is a Spark SQL expression over one row, plus one small aggregate that holds the
reference make-up of each language. Long arrays are bound to a lambda variable, so that they are
computed once and not again for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakless.llm.common import read_table, stored, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
#: A text fails with fewer words, or with a greater percentage of its words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
BASE_FAILED = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words"
#: Divergences (0 to 1) above which a text fails, and the least length at which each is judged.
MOST_CLASS_DIVERGENCE, LEAST_CHARS = 0.185, 350
MOST_WORD_DIVERGENCE, LEAST_COMMON_WORDS = 0.28, 80
#: Frequent function words of each language; other languages are judged by their characters alone.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "für", "im"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}


def repeated_window_words(column: str, size: int = WINDOW_WORDS) -> Column:
    """How many words of an array column stand in a window of ``size`` words that occurs at least twice in it."""
    window = ", ".join(f"w[i + {k}]" for k in range(size))
    return F.expr(f"""transform(transform(array(transform({column}, x -> xxhash64(x))), w -> if(size(w) < {size}, array(),
        transform(sequence(0, size(w) - {size}), i -> xxhash64({window})))), h ->
        if(size(array_distinct(h)) = size(h), 0L,
           transform(array(sort_array(transform(h, (x, i) -> struct(x as x, i as i)))), s ->
             transform(array(sort_array(transform(filter(s, (e, k) ->
                 (k > 0 and s[greatest(k - 1, 0)].x = e.x) or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].x = e.x)), e -> e.i))), p ->
               aggregate(transform(p, (at, k) -> least({size}, if(k = size(p) - 1, {size}, p[least(k + 1, size(p) - 1)] - at))),
                         0L, (total, n) -> total + n))[0])[0]))[0]""")


def divergence(p: str, q: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two array columns of counts, each taken as shares; null if either is empty."""
    return F.expr(f"""transform(array(struct(aggregate({p}, 0D, (a, x) -> a + x) as np, aggregate({q}, 0D, (a, x) -> a + x) as nq)), n ->
        if(n.np > 0 and n.nq > 0, sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) ->
            if(x > 0, x / n.np * log2(2 * x / n.np / (x / n.np + y / n.nq)), 0D) / 2
          + if(y > 0, y / n.nq * log2(2 * y / n.nq / (x / n.np + y / n.nq)), 0D) / 2), 0D, (a, x) -> a + x))), null))[0]""")


def text_profile(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: key, ``lang``, the base counts, ``classes`` (characters by class) and ``common`` (common words, then others).

    A null text has no words and only zero counts; a null language is a language of its own.
    """
    lists = F.create_map(*[x for lang, found in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, found)))])
    rows = docs.select(F.col(key_col).alias("key"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("__words", words(F.col("text"))).withColumn("__list", F.coalesce(lists[F.col("lang")], F.expr("array_repeat(cast(null as string), 12)")))
    known = ", ".join(f"'{w}'" for w in sorted({w for found in COMMON_WORDS.values() for w in found}))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    rows = rows.select(
        "key", "lang", F.size("__words").cast("long").alias("n_words"), F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        F.expr("""transform(array(filter(split(text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')),
                  l -> size(l) - size(array_distinct(l)))[0]""").cast("long").alias("n_dup_lines"),
        repeated_window_words("__words").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("upper"), count(r"\p{N}").alias("digits"), count(r"[.,;:!?'\"()-]").alias("marks"),
        F.expr(f"""transform(array(filter(transform(__words, w -> lower(w)), w -> w in ({known}))), found ->
                   transform(__list, c -> size(filter(found, w -> w = c))))[0]""").alias("common"))
    letters = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("marks") - F.col("n_symbols")
    return rows.select("key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       F.array(letters, "upper", "digits", "marks", "n_symbols", "n_words").cast("array<double>").alias("classes"),
                       F.concat("common", F.array(F.col("n_words") - F.expr("aggregate(common, 0, (a, x) -> a + x)"))).cast("array<double>").alias("common"))


def language_references(profiles: DataFrame) -> DataFrame:
    """Make-up of each language: for each class and common word the median share over its long texts that pass the base rules.

    Rows with the same profile, as copies have, count once. Medians keep the reference that of usual texts while less than
    half of a language's different texts are junk.
    """
    def usual(column: str, n: int, whole: str) -> Column:
        return F.array(*[F.percentile_approx(F.col(column)[i] / F.col(whole), 0.5, 1000) for i in range(n)]).alias(f"{column}_of_lang")
    sound = profiles.where(f"n_words >= {LEAST_COMMON_WORDS} and not ({BASE_FAILED})")
    different = sound.select("lang", "n_words", "word_chars", "classes", "common").distinct()
    return different.groupBy("lang").agg(usual("classes", 6, "word_chars"), usual("common", 13, "n_words"))


def judge_quality(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: key, base counts, ``base_failed``, ``kept`` and both divergences.

    A text that passes the base rules is dropped only where it is long enough to judge and its
    characters or common words diverge from those of its language.
    """
    profiles = stored(text_profile(docs, key_col, text_col, lang_col), "profiles")
    references = stored(language_references(profiles), "references")  # its size is then known, so that it is broadcast while small
    judged = profiles.join(references, "lang", "left").select(
        "*", divergence("classes", "classes_of_lang").alias("class_divergence"), divergence("common", "common_of_lang").alias("word_divergence"),
        F.expr(BASE_FAILED).alias("base_failed"))
    odd = F.expr(f"""(word_chars >= {LEAST_CHARS} and coalesce(class_divergence, 0) > {MOST_CLASS_DIVERGENCE})
                  or (n_words >= {LEAST_COMMON_WORDS} and coalesce(word_divergence, 0) > {MOST_WORD_DIVERGENCE})""")
    return judged.select("key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~odd).alias("kept"), "class_divergence", "word_divergence")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    return judged.withColumnRenamed("key", "doc_id")
