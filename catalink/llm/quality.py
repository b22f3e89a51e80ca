"""Quality rules: how far a text's histograms lie from those of its language.

Every text gets counts of its characters by class and of its language's most
common words. Both histograms are compared with the language's reference
histogram by the Jensen-Shannon distance (base 2, so 0 to 1). The references
come from the corpus itself: per language, the median share of each class or
word over all texts that pass the base rules, which junk in less than half of
the texts cannot move. Only column functions are used.

Results for special rows: a null or empty text has no words and fails the base
rule; texts under the minimum lengths are not compared; languages without a
word list share one reference of characters and have none of words; a histogram
without a reference is not compared. Repeated rows are judged alike, each by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import stored
from catalink.llm.words import bind, words_of

#: The most common words of each language, most frequent first.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "on", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "pour", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
}
N_COMMON = 12
#: Character classes in the order in which they are taken out of a text; the rest is "other".
CHARACTER_CLASSES = [r"\p{Ll}+", r"[\x20\x09-\x0D]+", r"\p{Lu}+", r"[.,;:!?'\"()-]+", r"\p{N}+", r"\p{L}+"]

MIN_WORDS = 50          # base rule, and least length for comparing word histograms
MIN_CHARACTERS = 200    # least length for comparing character histograms
MAX_REPEATED = 50       # percent of words in repeated three-word windows
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that ``hashes`` holds twice or more."""
    n = F.size("hashes")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2))))
    hashed = rows.withColumn("windows", windows)
    # Sorting the windows brings equal ones together; most texts have none and skip it.
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.arrays_zip(F.col("windows").alias("h"), F.sequence(F.lit(0), n - 3).alias("i")))))
    h = F.col("ordered.h")
    equal = ordered.withColumn("next_equal", F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: a.eqNullSafe(b)))
    places = equal.withColumn("places", F.sort_array(F.filter(F.col("ordered.i"), lambda _, j: (
        F.get("next_equal", j) | ((j > 0) & F.get("next_equal", F.greatest(j - 1, F.lit(0))))))))
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")),
                       lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return (places.withColumn("n_repeat_words",
                              F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
            .drop("windows", "ordered", "next_equal", "places"))


def _with_character_counts(rows: DataFrame) -> DataFrame:
    """Add ``characters``: how many characters fall into each class, then all others.

    ``left`` is what the first class leaves of a text that had ``length`` characters.
    """
    steps = ["left"]
    for i, pattern in enumerate(CHARACTER_CLASSES[1:]):
        rows = rows.withColumn(f"left{i}", F.regexp_replace(steps[-1], pattern, ""))
        steps.append(f"left{i}")
    lengths = [F.col("length"), *(F.length(x) for x in steps)]
    return (rows.withColumn("characters", F.array(*(a - b for a, b in zip(lengths, lengths[1:])), lengths[-1]))
            .drop("length", *steps))


def _with_common_counts(rows: DataFrame) -> DataFrame:
    """Add ``commons``: occurrences in ``hashes`` of each common word of ``language``, then of
    all other words; null for languages without a list."""
    listed = F.lit(None).cast("array<bigint>")
    for name, words in COMMON_WORDS.items():
        listed = F.when(F.col("language") == name, F.array(*(F.xxhash64(F.lit(w)) for w in words))).otherwise(listed)
    found = F.transform(listed, lambda w: F.size("hashes") - F.size(F.array_remove("hashes", w)))
    return (rows.withColumn("found", found)
            .withColumn("commons", F.concat("found", F.array(
                F.size("hashes") - F.aggregate("found", F.lit(0), lambda a, b: a + b))))
            .drop("found"))


def _shares(counts: Column) -> Column:
    return bind(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
                lambda n: F.when(n > 0, F.transform(counts, lambda c: c / n)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, between 0 and 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(F.lit(2.0) * a / (a + b))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per row of ``docs``: ``id`` (the key), ``language``, the counts and both histograms."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("whole", "\n", -1), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    rows = (docs.select(F.col(key).alias("id"), whole.alias("whole"), words_of(F.col(text)).alias("words"),
                        F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise("").alias("language"))
            .select("id", "language", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("whole", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.length("whole").alias("length"),
                    F.regexp_replace("whole", CHARACTER_CLASSES[0], "").alias("left"),
                    # From here on words are their 64-bit hashes, which are cheap to move and compare.
                    F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), lines.alias("lines"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .drop("lines"))
    return (_with_repeat_words(_with_common_counts(_with_character_counts(rows)))
            .select("id", "language", *COUNTS, "characters", "commons"))


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per row of ``docs``: key, counts, ``base_failed``, ``kept`` and both distances."""
    rows = stored(measured(docs, key, text, lang), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    n_characters = F.aggregate("characters", F.lit(0), lambda a, b: a + b)
    shares = rows.select("id", "language", *COUNTS, failed.alias("base_failed"),
                         F.when(n_characters >= MIN_CHARACTERS, _shares(F.col("characters"))).alias("p_chars"),
                         F.when(F.col("n_words") >= MIN_WORDS, _shares(F.col("commons"))).alias("p_words"))
    # Broadcast is safe: the languages are those of COMMON_WORDS and one for all others.
    found = shares.join(F.broadcast(_references(shares)), "language", "left").select(
        "id", *COUNTS, "base_failed",
        jensen_shannon(F.col("p_chars"), F.col("q_chars")).alias("character_distance"),
        jensen_shannon(F.col("p_words"), F.col("q_words")).alias("word_distance"))
    near = ((F.coalesce(F.col("character_distance"), F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce(F.col("word_distance"), F.lit(0.0)) <= MAX_WORD_DISTANCE))
    return found.select(F.col("id").alias(key), *COUNTS, "base_failed", (~F.col("base_failed") & near).alias("kept"),
                        "character_distance", "word_distance")


def _references(shares: DataFrame) -> DataFrame:
    """One row per language, at most ``len(COMMON_WORDS) + 1``: the reference histograms."""
    def medians(name: str, n: int) -> Column:
        return F.filter(F.array(*(F.percentile_approx(F.get(F.col(name), F.lit(i)), 0.5) for i in range(n))),
                        lambda x: x.isNotNull())
    return (shares.filter(~F.col("base_failed")).groupBy("language")
            .agg(medians("p_chars", len(CHARACTER_CLASSES) + 1).alias("q_chars"),
                 medians("p_words", N_COMMON + 1).alias("q_words"))
            .select("language", _shares(F.col("q_chars")).alias("q_chars"), _shares(F.col("q_words")).alias("q_words")))


def passing(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    good = judged(docs, key, text, lang).filter("kept").select(key).distinct()
    return docs.join(good, key, "left_semi").select(docs.columns)
