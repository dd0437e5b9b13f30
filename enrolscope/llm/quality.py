"""Quality rules for documents: base counts, and divergence from normal prose.

Every document gets two histograms, one over classes of characters and one over common
words.  The same histograms, summed over all documents of a language, are that
language's reference.  A document whose Jensen-Shannon distance from its language's
reference is large (shouting, tables, symbol noise, text without ordinary words) is rejected.
Distances of short texts say little, so each has a minimum length below which it is not
used.  All of it runs in Spark SQL functions, on one pass over the texts.

How far a text without any common word is from its reference depends on how many the
language's documents have.  So the limit for texts with fewer common words than usual is
a part of that distance.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolscope.llm.common import free_name, let, whole_text, words_of
from enrolscope.session import TableSpool

#: The most common words of each language that has a reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}

#: Character classes taken out of a text one after another; what is left is symbols.
CHARACTER_CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"[\p{Lt}\p{Lm}\p{Lo}\p{M}]+", r"\p{N}+", r"[.,;:!?'\"()\-]+"]

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the defaults keep ordinary prose of any length.

    ``wordless_part`` is the part of the distance of a text without common words from which
    on a text has too few of them; ``max_word_distance`` holds for all texts.
    ``max_character_distance`` is that of long texts.  One number or token shifts a short text
    more, so ``character_allowance`` divided by the text's length is added.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_character_distance: float = 0.22
    character_allowance: float = 24.0
    max_word_distance: float = 0.4
    wordless_part: float = 0.8
    min_characters: int = 200
    min_histogram_words: int = 100
    common_words: dict[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)

    @property
    def vocabulary(self) -> list[str]:
        return sorted({w for words in self.common_words.values() for w in words})


#: From so many words on, repeated windows are found by whole hashes, which takes longer.
LONG_TEXT = 10_000


def repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that occurs at least twice."""

    def covered(grams: Column, n: Column, hashes: Column) -> Column:
        # One number holds a window's hash and, as the remainder by n, its position, so
        # that sorting plain numbers brings equal windows together.
        keys = F.transform(grams, lambda h, i: F.pmod(h, hashes) * n + i)

        def positions(s: Column) -> Column:
            window = lambda key: key - key % n
            same = lambda key, other: F.coalesce(window(key) == window(other), F.lit(False))
            twice = F.filter(s, lambda key, i: same(key, F.get(s, i + 1)) | same(key, F.get(s, i - 1)))
            return F.flatten(F.transform(twice, lambda key: F.array(key % n, key % n + 1, key % n + 2)))

        return F.size(F.array_distinct(let(F.sort_array(keys), positions)))

    def covered_in_long_text(grams: Column) -> Column:
        # With many positions too few bits would be left for the hash.
        keys = F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def positions(s: Column) -> Column:
            same = lambda key, other: F.coalesce(key["h"] == other["h"], F.lit(False))
            twice = F.filter(s, lambda key, i: same(key, F.get(s, i + 1)) | same(key, F.get(s, i - 1)))
            return F.flatten(F.transform(twice, lambda key: F.array(key["i"], key["i"] + 1, key["i"] + 2)))

        return F.size(F.array_distinct(let(F.sort_array(keys), positions)))

    grams = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                    1, F.greatest(F.size(words) - 2, F.lit(0)))
    # Most texts repeat nothing; only the others are sorted.
    counted = lambda g: let(F.size(g).cast("long"), lambda n: let(
        F.floor(F.lit(2.0 ** 62) / n), lambda hashes: covered(g, n, hashes)))
    repeats = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).when(
        F.size(g) > LONG_TEXT, covered_in_long_text(g)).otherwise(counted(g)))
    return F.when(F.size(words) < 4, 0).otherwise(repeats)


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _character_histogram(solid: Column, classes: list[str] = CHARACTER_CLASSES) -> Column:
    """Characters per class, for a text without white space."""
    if not classes:
        return F.array(F.char_length(solid))
    rest = F.regexp_replace(solid, classes[0], "")
    return let(rest, lambda r: F.concat(F.array(F.char_length(solid) - F.char_length(r)),
                                        _character_histogram(r, classes[1:])))


def _word_histogram(words: Column, vocabulary: list[str]) -> Column:
    """Occurrences of each vocabulary word, then of all other words."""
    bins = F.array(*[F.lit(w) for w in vocabulary])

    def counts(common: Column) -> Column:
        each = F.transform(bins, lambda w: F.size(common) - F.size(F.array_remove(common, w)))
        return F.concat(each, F.array(F.size(words) - F.size(common)))

    return let(F.filter(words, lambda w: w.isin(vocabulary)), counts)


def text_features(text: Column, rules: QualityRules) -> Column:
    """Counts and histograms of one text as a struct."""

    def of_words(words: Column, whole: Column) -> Column:
        return let(F.array_join(words, ""), lambda solid: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(solid).cast("long").alias("word_chars"),
            (F.char_length(solid) - F.char_length(F.translate(solid, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            duplicate_lines(whole).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            _character_histogram(solid).alias("characters"),
            _word_histogram(words, rules.vocabulary).alias("common"),
        ))

    return let(words_of(text), lambda words: of_words(words, whole_text(text)))


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from reference shares."""

    def distance(total: Column) -> Column:
        def term(count: Column, q: Column) -> Column:
            p = count / total
            m = (p + q) / 2
            return (F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
                    + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2

        parts = F.zip_with(counts, reference, term)
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x)))

    total = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x)
    return let(total, lambda t: F.when(t > 0, distance(t)))


def language_references(features: DataFrame, column: str, lang: str, rules: QualityRules) -> dict[str, tuple]:
    """Shares per character class and common word in all documents of each known language.

    At most one small row per language of ``rules.common_words`` reaches the driver.
    """
    widths = {"characters": len(CHARACTER_CLASSES) + 1, "common": len(rules.vocabulary) + 1}
    sums = [F.array(*[F.sum(F.get(F.col(f"{column}.{name}"), i).cast("double")) for i in range(n)]).alias(name)
            for name, n in widths.items()]
    rows = features.where(F.col(lang).isin(list(rules.common_words))).groupBy(lang).agg(*sums).collect()
    shares = lambda counts: [c / sum(counts) for c in counts]
    return {r[0]: (shares(r["characters"]), shares(r["common"])) for r in rows if sum(r["common"])}


def wordless_distance(reference: list[float]) -> float:
    """Jensen-Shannon distance of a text without common words from a reference's word shares."""
    other = reference[-1]
    rest = other * log2(2 * other / (1 + other)) if other else 0.0
    return sqrt(max(0.0, 1 - other + log2(2 / (1 + other)) + rest) / 2)


def _usual_weights(lang: str, reference: list[float], rules: QualityRules) -> list[float]:
    """Weights that give a text with the usual share of its language's common words their sum 1 per word."""
    own = [w in rules.common_words[lang] for w in rules.vocabulary] + [False]
    usual = sum(share for share, mine in zip(reference, own) if mine)
    return [1 / usual if mine and usual else 0.0 for mine in own]


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(), keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column of counts, distances and the verdict, added last.

    ``docs`` needs ``text`` and ``lang``.  The struct holds ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``character_distance``, ``word_distance`` and ``kept``; its name is ``quality``,
    with underscores if ``docs`` has such a column.

    * A null text counts as empty; it has no words and fails the base rules.
    * Distances are those to the reference of the document's ``lang``.  Where that is null
      or has no reference, both are null and do not count.
    * Repeated rows are judged alike, each on its own.

    The features are written once to the work folder, with the text unless
    ``keep_text`` is false, so neither pass nor verdict shuffles or recomputes them.
    """
    column = free_name(docs, "quality")
    features = docs.withColumn(column, text_features(F.col("text"), rules))
    spool = TableSpool(docs.sparkSession, "quality")
    features = spool.save(features if keep_text else features.drop("text"), "features")
    references = language_references(features, column, "lang", rules)

    def of_language(values: dict[str, list[float]]) -> Column:
        known = F.create_map(*[x for lang, v in values.items() for x in (F.lit(lang), F.array(*map(F.lit, v)))])
        return F.element_at(known, F.col("lang"))

    def distance(name: str, place: int) -> Column:
        if not references:
            return F.lit(None).cast("double")
        return let(of_language({lang: r[place] for lang, r in references.items()}),
                   lambda r: F.when(r.isNotNull(), divergence(F.col(f"{column}.{name}"), r)))

    q = F.col(column)

    def lacks_words(distance: Column) -> Column:
        """Whether a text has fewer common words than usual and is nearly as far off as one without any."""
        if not references:
            return F.lit(False)
        limit = of_language({lang: [rules.wordless_part * wordless_distance(r[1])] for lang, r in references.items()})
        weights = of_language({lang: _usual_weights(lang, r[1], rules) for lang, r in references.items()})
        usual = F.aggregate(F.zip_with(q["common"], weights, lambda n, w: n * w), F.lit(0.0), lambda acc, x: acc + x)
        return (distance > limit[0]) & (usual < q["n_words"])

    def verdict(distances: Column) -> Column:
        characters, words = distances["characters"], distances["words"]
        base_failed = (q["n_words"] < rules.min_words) | (q["n_repeat_words"] > rules.max_repeat_share * q["n_words"])
        character_limit = rules.max_character_distance + rules.character_allowance / q["word_chars"]
        odd_characters = (q["word_chars"] >= rules.min_characters) & (characters > character_limit)
        odd_words = (q["n_words"] >= rules.min_histogram_words) & (
            (words > rules.max_word_distance) | lacks_words(words))
        kept = ~base_failed & ~F.coalesce(odd_characters, F.lit(False)) & ~F.coalesce(odd_words, F.lit(False))
        counts = [q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(*counts, base_failed.alias("base_failed"), characters.alias("character_distance"),
                        words.alias("word_distance"), kept.alias("kept"))

    both = F.struct(distance("characters", 0).alias("characters"), distance("common", 1).alias("words"))
    return features.withColumn(column, let(both, verdict))


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns."""
    judged = judge_quality(docs, rules)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)
