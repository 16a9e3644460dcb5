"""Quality rules: repetition limits and divergence from the usual text of a language.

All work is done in column expressions over one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.stored import stored

#: Common function words by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "das", "den", "von", "ist", "mit", "sich", "auf", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "las", "un", "por", "con"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
#: Character classes counted by pattern; all other characters form one more class.
CHARACTER_CLASSES = [r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"[\x20\x09-\x0D]", r"[.,;:!?'\"()-]", r"[#*$%&|<>]"]
MIN_CHARACTERS = 400
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for a row and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(hashes: Column) -> Column:
    """Positions covered by 5-word windows whose hash occurs more than once."""
    def repeated(ordered: Column) -> Column:
        at = lambda i: F.get(ordered, i)["h"]
        return F.array_sort(F.transform(
            F.filter(F.transform(ordered, lambda e, i: F.struct(
                e["p"].alias("p"), (F.coalesce(at(i - 1) == e["h"], F.lit(False)) | F.coalesce(at(i + 1) == e["h"], F.lit(False))).alias("r"))),
                lambda e: e["r"]), lambda e: e["p"]))

    def width(found: Column) -> Column:
        steps = F.transform(found, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(found, i + 1) - p, F.lit(5))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    return let(ordered, lambda o: let(repeated(o), width))


def repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that the text holds twice or more, first ones included."""
    def windows(h: Column) -> Column:
        return F.when(F.size(h) < 5, F.array().cast("array<long>")).otherwise(
            F.transform(F.slice(h, 1, F.greatest(F.size(h) - 4, F.lit(0))),
                        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2), F.get(h, i + 3), F.get(h, i + 4))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(_covered(g))))


def _words(text: Column) -> Column:
    spaced = F.translate(text, "\t\n\x0b\f\r", "     ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def text_counts(docs: DataFrame, id_col: str, text: str, lang: str) -> DataFrame:
    """Counts behind the rules, one row per document: words, symbols, repetition and two histograms."""
    body = F.coalesce(F.col(text), F.lit(""))
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    classes = [F.regexp_count(F.col("body"), F.lit(p)) for p in CHARACTER_CLASSES]
    lines = F.filter(F.split("body", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)

    def histogram(found: Column, common: Column) -> Column:
        return F.transform(common, lambda c: F.size(F.filter(found, lambda w: w == c)))

    common = F.element_at(lists, F.col("lang"))
    return (docs.select(F.col(id_col).alias("id"), F.col(lang).alias("lang"), body.alias("body"))
            .select("id", "lang", F.length("body").alias("n_chars"), F.array(*classes).alias("classes"),
                    F.length(F.translate("body", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    let(_words(F.col("body")), lambda w: F.struct(
                        F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"),
                        let(F.filter(F.transform(w, lambda x: F.lower(x)), lambda x: F.array_contains(common, x)),
                            lambda found: histogram(found, common)).alias("common"))).alias("w"))
            .select("id", "lang", "n_chars", "classes", "word_chars", "n_dup_lines", "w.*",
                    F.element_at("classes", 6).cast("long").alias("n_symbols"))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


def _with_rest(counts: Column, total: Column) -> Column:
    """Shares of a histogram, with a last one for all that it does not count."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts.cast("array<long>"), F.array(rest.cast("long"))), lambda c: c / whole)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def language_references(counts: DataFrame) -> DataFrame:
    """Character and common-word shares of all documents of each language that pass the base rules."""
    n, k = len(CHARACTER_CLASSES), len(next(iter(COMMON_WORDS.values())))
    total = lambda c, i: F.sum(F.get(F.col(c), F.lit(i))).alias(f"{c}_{i}")
    sums = (counts.filter(~F.col("base_failed")).groupBy("lang")
            .agg(F.sum("n_chars").alias("chars"), F.sum("n_words").alias("words"),
                 *[total("classes", i) for i in range(n)], *[total("common", i) for i in range(k)]))
    return sums.select(F.col("lang").alias("ref_lang"),
                       _with_rest(F.array(*[f"classes_{i}" for i in range(n)]), F.col("chars")).alias("ref_classes"),
                       F.when(F.col("common_0").isNotNull(), _with_rest(F.array(*[f"common_{i}" for i in range(k)]), F.col("words"))).alias("ref_common"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts and verdict of every document.

    Base rules reject a text of fewer than 10 words, or one with over 20 % of its
    words in repeated 5-word windows.  Beyond that, a text is rejected if its
    character classes or its common words lie too far from those of its language.
    Texts under MIN_CHARACTERS or MIN_WORDS are not held against the respective
    reference, nor is the word histogram of a language without a word list.
    Documents of unknown language form a language of their own.  A null text
    counts as empty.  Rows that repeat are judged alike, row by row.
    """
    counts = stored(text_counts(docs, id_col, text, lang), "text-counts")
    reference = language_references(counts)
    return (counts.join(reference, counts["lang"].eqNullSafe(reference["ref_lang"]), "left")
            .withColumn("character_distance", jensen_shannon(_with_rest(F.col("classes"), F.col("n_chars")), F.col("ref_classes")))
            .withColumn("word_distance", jensen_shannon(_with_rest(F.col("common"), F.col("n_words")), F.col("ref_common")))
            .withColumn("kept", ~F.col("base_failed")
                        & ~((F.col("n_chars") >= MIN_CHARACTERS) & F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False)))
                        & ~((F.col("n_words") >= MIN_WORDS) & F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "character_distance", "word_distance"))
