"""Quality rules: base counts, and divergence from the document's language.

A document is compared with its language in two ways: which kinds of
characters it uses, and how often it uses the language's common words.  Both
references are counted over the whole corpus, so they follow the data.  A
language with too little text for references of its own is compared with what
all languages have in common: how often a language uses its most common word,
its second and so on, and which kinds of characters prose has.  The
distance is the square root of the Jensen-Shannon divergence in bits, from 0
(same shares) to 1 (nothing in common).  Running prose stays close to its
language; symbol noise, shouting, word lists and menus do not.

Everything is a built-in expression.  One count of the words per language feeds
both references: character kinds and terms are taken from the distinct words
and weighted with their counts.
"""

from __future__ import annotations

from functools import reduce
from math import log, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .columns import bind, join_small, whole_text, word_array

SYMBOLS = r"[#*$%&|<>]"

# Kinds of characters; each is matched on what the earlier ones leave. The rest is the last kind.
CHARACTER_KINDS = (r"\p{Ll}+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", r"[.,;:?'()\"-]+")

TERM_SEPARATOR = r"[^\p{L}\p{N}]+"

# A common word makes up this share of its language's words at least, so a language has at most 200.
COMMON_SHARE = 0.005

# A language's references are its own by ``terms / (terms + LANGUAGE_TERMS)`` and those of all languages by the
# rest, since a small language could be mostly one odd document.
LANGUAGE_TERMS = 10_000

# References of up to this many languages are broadcast, each with at most 200 words.
BROADCAST_LANGUAGES = 5_000


def _kind_counts(text: Column) -> Column:
    """Characters of each kind, as an array of longs."""

    def step(state: Column, pattern: Column) -> Column:
        return bind(
            F.regexp_replace(state["rest"], pattern, F.lit("")),
            lambda rest: F.struct(
                rest.alias("rest"),
                F.concat(state["counts"], F.array((F.length(state["rest"]) - F.length(rest)).cast("long"))).alias("counts"),
            ),
        )

    start = F.struct(text.alias("rest"), F.array().cast("array<bigint>").alias("counts"))
    state = reduce(lambda s, p: bind(s, lambda bound: step(bound, F.lit(p))), CHARACTER_KINDS, start)
    return bind(state, lambda s: F.concat(s["counts"], F.array(F.length(s["rest"]).cast("long"))))


def _divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, each summing to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), total)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return bind(total, lambda n: F.transform(counts, lambda x: x / F.greatest(n, F.lit(1))))


def _window_hashes(words: Column) -> Column:
    """One hash for each 3-word window."""
    firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(firsts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, from the windows' hashes."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = F.filter(
            s,
            lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.array_sort(F.transform(same, lambda x: x["i"]))

    # Each further window adds the words that the one before it does not reach.
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        bind(placed, repeated),
        start,
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per language: its shares of character kinds, common words and their shares.

    Counts every word of every document.  A null language is a language of its
    own.  Returns ``ref_lang, kind_shares, common_words, common_shares``; the last
    array has one more entry, the share of all other words.

    The fewer terms a language has, the closer its shares are to those of all languages (see
    ``LANGUAGE_TERMS``): for a common word, the share that words of its rank have over all
    languages.  An empty word fills a missing rank.
    """
    counts = materialize(
        docs.select(
            F.coalesce(F.col(lang), F.lit("")).alias("ref_lang"), F.explode(word_array(whole_text(F.col(text)))).alias("word")
        )
        .groupBy("ref_lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    word_terms = F.array_remove(F.split(F.lower("word"), TERM_SEPARATOR), "")
    kinds = F.col("kinds")
    sizes = materialize(
        counts.select("ref_lang", "n", _kind_counts(F.col("word")).alias("kinds"), F.size(word_terms).alias("n_terms"))
        .groupBy("ref_lang")
        .agg(
            F.array(*[F.sum(kinds[i] * F.col("n")) for i in range(len(CHARACTER_KINDS) + 1)]).alias("kinds"),
            F.sum(F.col("n_terms") * F.col("n")).alias("total"),
        )
    )
    terms = counts.select("ref_lang", "n", F.explode(word_terms).alias("term")).groupBy("ref_lang", "term").agg(F.sum("n").alias("n"))
    common = (
        join_small(terms, sizes.select("ref_lang", "total"), "ref_lang")
        .where(F.col("n") >= F.col("total") * COMMON_SHARE)
        .groupBy("ref_lang")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("n") / F.col("total")).alias("share"), "term")), asc=False).alias("common"))
    )
    languages = materialize(sizes.join(common, "ref_lang", "left"))
    return _with_pooled(languages).select(
        "ref_lang",
        "kind_shares",
        "common_words",
        F.concat("shares", F.array(F.lit(1.0) - F.aggregate("shares", F.lit(0.0), lambda acc, x: acc + x))).alias("common_shares"),
    )


def _with_pooled(languages: DataFrame) -> DataFrame:
    """``ref_lang, kind_shares, common_words, shares``: a language's own, blended with those of all languages."""
    kinds = F.col("kinds")
    sums = languages.agg(F.sum("total").alias("total"), *[F.sum(kinds[i]).alias(f"k{i}") for i in range(len(CHARACTER_KINDS) + 1)]).first()
    characters = [sums[f"k{i}"] or 0 for i in range(len(CHARACTER_KINDS) + 1)]
    small, capital, caseless, *others = [F.lit(n / max(1, sum(characters))) for n in characters]
    # At most 200 ranks, see COMMON_SHARE.
    ranks = (
        languages.select("total", F.posexplode("common").alias("rank", "word"))
        .groupBy("rank")
        .agg(F.sum(F.col("word")["share"] * F.col("total")).alias("n"))
        .orderBy("rank")
        .collect()
    )
    shares = [r["n"] / sums["total"] for r in ranks if r["n"] >= COMMON_SHARE * sums["total"]] or [0.0]
    # A script without capitals has its letters in another kind than the small letters of other scripts.
    part = F.coalesce(F.try_divide(kinds[2], kinds[0] + kinds[2]), F.lit(0.0))
    pooled_kinds = F.array((small + caseless) * (1 - part), capital, (small + caseless) * part, *others)
    own = F.coalesce(F.col("total"), F.lit(0)) / (F.coalesce(F.col("total"), F.lit(0)) + LANGUAGE_TERMS)
    common = F.coalesce("common", F.array().cast("array<struct<share:double,term:string>>"))
    pooled = F.array(*[F.lit(x) for x in shares])
    ranked = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(common), F.lit(len(shares))) - 1),
        lambda i: F.struct(
            F.coalesce(F.get(common, i)["term"], F.lit("")).alias("term"),
            (F.coalesce(F.get(common, i)["share"], F.lit(0.0)) * own + F.coalesce(F.get(pooled, i), F.lit(0.0)) * (1 - own)).alias("share"),
        ),
    )
    blended = F.zip_with(_shares(kinds), pooled_kinds, lambda x, y: F.coalesce(x, y) * own + y * (1 - own))
    return languages.select("ref_lang", F.coalesce(blended, pooled_kinds).alias("kind_shares"), ranked.alias("ranked")).select(
        "ref_lang", "kind_shares", F.col("ranked")["term"].alias("common_words"), F.col("ranked")["share"].alias("shares")
    )


def quality_verdicts(
    docs: DataFrame,
    references: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_kind_distance: float = 0.3,
    max_word_distance: float = 0.1,
    chance_deviations: float = 3.0,
    min_characters: int = 200,
    min_terms: int = 50,
) -> DataFrame:
    """Base counts and verdict for every document, one row per input row.

    ``kind_distance`` and ``word_distance`` are null where the text is shorter than
    ``min_characters`` or ``min_terms``; a null distance never rejects.  A text strays from its language by chance, the more the shorter it is: with
    ``k`` common words, the squared distance of ``n`` random terms is about a chi-squared
    number with ``k`` degrees of freedom, divided by ``8 n ln 2``.  The squared word limit is
    ``max_word_distance`` squared plus that number's mean and ``chance_deviations`` standard
    deviations.  A null or empty text has zero counts and fails the base rule.  Repeated rows each get their own row; other columns are ignored.
    """
    words = F.col("words")
    lines = F.col("lines")
    base = docs.select(
        F.col(key).alias(key), F.coalesce(F.col(lang), F.lit("")).alias("ref_lang"), whole_text(F.col(text)).alias("body")
    ).select(
        key,
        "ref_lang",
        "body",
        word_array(F.col("body")).alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).withColumn("windows", _window_hashes(words))
    measured = base.select(
        key,
        "ref_lang",
        F.size(words).cast("long").alias("n_words"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
        _kind_counts(F.array_join(words, "")).alias("kinds"),
        F.array_remove(F.split(F.lower("body"), TERM_SEPARATOR), "").alias("terms"),
    )
    word_chars = F.aggregate("kinds", F.lit(0).cast("long"), lambda acc, x: acc + x)

    def term_counts(places: Column) -> Column:
        found = F.array_remove(places, 0)
        each = bind(
            found,
            lambda f: F.transform(
                F.sequence(F.lit(1), F.size("common_words")),
                lambda k: (F.size(f) - F.size(F.array_remove(f, k.cast("long")))).cast("long"),
            ),
        )
        return F.concat(each, F.array((F.size(places) - F.size(found)).cast("long")))

    places = F.transform("terms", lambda t: F.array_position(F.col("common_words"), t))
    judged = join_small(measured, references, "ref_lang", "left", BROADCAST_LANGUAGES).select(
        key,
        "n_words",
        word_chars.alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.when(
            F.col("kind_shares").isNotNull() & (word_chars >= min_characters),
            _divergence(_shares(F.col("kinds")), F.col("kind_shares")),
        ).alias("kind_distance"),
        F.size("terms").alias("n_terms"),
        (F.size("common_shares") - 1).alias("n_common"),
        F.when(
            F.col("common_shares").isNotNull() & (F.size("terms") >= min_terms),
            _divergence(_shares(bind(places, term_counts)), F.col("common_shares")),
        ).alias("word_distance"),
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    chance = (F.col("n_common") + chance_deviations * sqrt(2) * F.sqrt("n_common")) / (8 * log(2) * F.greatest("n_terms", F.lit(1)))
    close = (F.coalesce("kind_distance", F.lit(0.0)) <= max_kind_distance) & F.coalesce(
        F.pow("word_distance", F.lit(2)) <= max_word_distance**2 + chance, F.lit(True)
    )
    return judged.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & close).alias("kept"), "kind_distance", "word_distance",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document in ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_verdicts(docs, language_references(docs))
