"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a document: its characters by class and its words by common word.
Each is compared with the same histogram of all sound documents in the document's language
by Jensen-Shannon distance, from 0 (equal) to 1 (nothing in common).  Menus, symbol litter,
shouting and word salad lie far from running text in one of the two.  Texts too short for
steady histograms, and languages with little text, aren't judged this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import blank_words, read_documents
from stockroom.operators.joins import broadcast_if_small
from stockroom.sources.storage import run_folder, write_table

#: Most languages whose references are sent to every task, at about a kilobyte each.
SENT_LANGUAGES = 10_000
#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on",
    "le", "la", "de", "et", "les", "des", "un", "que", "pour", "dans",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "im",
    "el", "en", "y", "los", "se", "del", "las", "por", "una", "con",
)
#: Classes besides small letters, as patterns over what is left once those are removed.
CHARACTER_CLASSES = ("\\p{Lu}", "[\\p{L}&&[^\\p{Lu}]]|\\p{M}", "\\p{N}", "\\s", "[.,;:?'\"()-]")
#: Largest distance that a sound document may have.
MAX_CHARACTER_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.2
#: What chance adds to the squared distances of a text of one word; it falls with the length.
CHARACTER_NOISE = 2.5
WORD_NOISE = 6.0
#: Words that a text needs before its histograms count, and that a language's reference needs.
MIN_WORDS = 50
MIN_REFERENCE_WORDS = 1000

#: Words of 3-word windows that occur again in the text.  Windows are sorted by their whole hash,
#: which brings equal ones together, and keep their places beside it.
_WINDOWS = """sort_array(transform(slice(hashes, 1, greatest(n_words - 2, 0)),
    (h, i) -> struct(xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)) as hash, bigint(i) as place)))"""
_REPEATED = """sort_array(transform(filter(windows, (w, i) ->
    w.hash = get(windows, i + 1).hash or w.hash = get(windows, i - 1).hash), w -> w.place))"""
_COVERED = """aggregate(transform(repeated, (p, i) -> least(3L, coalesce(get(repeated, i + 1) - p, 3L))),
    0L, (total, x) -> total + x)"""


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to every document; a null text counts as an empty one.

    ``characters`` and ``common`` are the two histograms, as arrays of counts.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumns({"words": blank_words(F.col("text")), "lines": F.filter(
        F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))})
    counted = words.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "found": F.array(F.filter("words", lambda w: w.isin(*COMMON_WORDS))),
        "others": F.regexp_replace(text, "\\p{Ll}+", ""),
    }).drop("words", "lines")
    seen = counted.withColumn("windows", F.expr(_WINDOWS)).drop("hashes").withColumn("repeated", F.expr(_REPEATED))
    classes = [F.regexp_count("others", F.lit(c)).cast("long") for c in CHARACTER_CLASSES]
    binned = seen.withColumns({
        "n_repeat_words": F.expr(_COVERED),
        "small": (F.length(text) - F.length("others")).cast("long"),
        "classes": F.array(*classes),
        # The outer transform binds the words found to a variable; otherwise they would be sought anew for each word.
        "hits": F.transform("found", lambda found: F.transform(
            F.array(*map(F.lit, COMMON_WORDS)),
            lambda c: F.size(F.filter(found, lambda w: w == c)).cast("long")))[0],
    })
    return binned.withColumns({
        "characters": F.concat(F.array("small"), "classes",
                               F.array(F.length("others").cast("long") - _total("classes"))),
        "common": F.concat("hits", F.array(F.col("n_words") - _total("hits"))),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    }).drop("windows", "repeated", "found", "others", "small", "classes", "hits")


def _total(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)


def language_references(measured: DataFrame) -> DataFrame:
    """The histograms of each language, summed over the documents given, as shares."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 2, "common": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, n in sizes.items() for i in range(n)]
    languages = measured.groupBy(F.col("lang").alias("of_lang"))
    arrays = {name: F.array(*[f"{name}{i}" for i in range(n)]) for name, n in sizes.items()}
    summed = languages.agg(F.sum("n_words").alias("of_words"), *sums).select("of_lang", "of_words", *[
        a.alias(f"sum_{name}") for name, a in arrays.items()])
    return summed.select("of_lang", "of_words", *[
        F.transform(f"sum_{name}", lambda x: x / total).alias(f"of_{name}")
        for name in sizes for total in [F.greatest(_total(f"sum_{name}"), F.lit(1))]])


def jensen_shannon(counts: str, shares: str) -> Column:
    """The square of the distance between a histogram of counts and one of shares: their divergence, in bits."""
    total = F.greatest(_total(counts), F.lit(1))
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(F.transform(counts, lambda x: x / total), shares, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0))


def _compare(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Add both distances and ``kept`` to measured documents.

    A sample of n words strays from its own source by about 1/n in divergence, so short
    texts are allowed more.  References are one short row a language.
    """
    near = [F.col(name) <= most ** 2 + noise / F.greatest(F.col("n_words"), F.lit(1)) for name, most, noise in (
        ("character_divergence", MAX_CHARACTER_DISTANCE, CHARACTER_NOISE), ("word_divergence", MAX_WORD_DISTANCE, WORD_NOISE))]
    steady = F.coalesce(F.col("of_words") >= MIN_REFERENCE_WORDS, F.lit(False)) & (F.col("n_words") >= MIN_WORDS)
    return (
        measured.join(references, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumns({"character_divergence": jensen_shannon("characters", "of_characters"),
                      "word_divergence": jensen_shannon("common", "of_common")})
        .withColumns({"kept": ~F.col("base_failed") & (~steady | (near[0] & near[1])),
                      "character_distance": F.sqrt("character_divergence"), "word_distance": F.sqrt("word_divergence")})
        .drop("of_lang", "of_words", "of_characters", "of_common", "character_divergence", "word_divergence")
    )


def judge_documents(measured: DataFrame) -> DataFrame:
    """Add ``character_distance``, ``word_distance`` and ``kept``, the rules' verdict, to measured documents.

    ``measured`` comes from ``text_measures``; it is written once to the shared work folder,
    so drop the text before if it isn't needed after.  Every row comes back.  A null text
    fails as an empty one does; documents without a language are compared with one another.
    References are summed over the documents that pass the base rules, then once more over
    those found near the first ones, which takes most of the litter out of them.
    """
    folder = run_folder(measured.sparkSession, "quality")
    stored = write_table(measured, f"{folder}/measured")
    counts = stored.select("lang", "n_words", "base_failed", "characters", "common")
    # References go to the documents; the other way round, a language's documents would meet in one task.
    sent = lambda sound, name: broadcast_if_small(write_table(language_references(sound), f"{folder}/{name}"), SENT_LANGUAGES)
    first = sent(counts.where(~F.col("base_failed")), "first")
    return _compare(stored, sent(_compare(counts, first).where("kept"), "second"))


def document_quality(spark, folder: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    measured = text_measures(read_documents(spark, folder).select("doc_id", "lang", "text")).drop("text")
    return judge_documents(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
