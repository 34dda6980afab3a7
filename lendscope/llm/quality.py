"""Quality rules for documents: a table of thresholds compiled into one projection.

All counts are DataFrame expressions over the whole text; no text is shuffled and
no user function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import WHITE_SPACE

SYMBOLS = "[#*$%&|<>]"
#: Languages whose function words are listed; texts marked as another one aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "on", "with", "as", "by", "this", "be", "are",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "que", "qui", "pour", "par", "dans", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ein", "eine", "ist", "nicht", "auf", "dem",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como",
)
#: Signs that may stand around a word without making it another one.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‹›„“”‟‚‘’‛–—―…·•。、，"
WINDOW = 5


class Rule(NamedTuple):
    """A document passes when low <= numerator / denominator <= high."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols per word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("exclamation and question marks per word", "n_calls", "n_words", 0.0, 0.3),
    Rule("stop words per word", "n_stop_words", "n_words", 0.03, 1.0),
    Rule("repeated lines per line", "n_dup_lines", "n_lines", 0.0, 0.3),
)


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside a window of five words that occurs twice or more.

    Window hashes are sorted with their positions, so equal ones are neighbours;
    the words that the repeated windows cover are summed over their sorted positions.
    Texts without a repeated window skip all that.
    """
    def same(j: Column, k: Column) -> Column:
        return F.coalesce(F.get("order", j)["h"] == F.get("order", k)["h"], F.lit(False))

    hashes = F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
                         lambda i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(WINDOW)]))
    order = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(F.transform("order", lambda x, j: F.when(same(j, j - 1) | same(j, j + 1), x["i"])),
                        lambda i: i.isNotNull())
    reach = F.transform("starts", lambda s, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW))))
    return (rows.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("hashes", F.when(F.col("n_words") >= WINDOW, hashes))
            .withColumn("order", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), order))
            .withColumn("starts", F.sort_array(repeated))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(reach, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
            .drop("word_hashes", "hashes", "order", "starts"))


def _measured(docs: DataFrame) -> DataFrame:
    """The rows of `docs` in the struct `document`, beside the counts that the rules use."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    language = F.col("document.lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    unlisted = ~F.substring_index(F.lower(language), "-", 1).isin(*STOP_WORD_LANGUAGES)
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    rows = (docs.select(F.struct("*").alias("document"))
            .withColumn("words", F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array()))
            .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != ""))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("n_stop_words", F.when(unlisted, F.size("words")).otherwise(F.size(F.filter(
                "words", lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(*STOP_WORDS)))))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_calls", F.regexp_count(text, F.lit("[!?]")).cast("long"))
            .withColumn("n_lines", F.size("lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .drop("lines"))
    return _with_repeats(rows).drop("words")


def _verdict(rules: Sequence[Rule]) -> Column:
    ratios = [F.col(r.numerator) / F.nullif(F.col(r.denominator), F.lit(0)) for r in rules]
    passed = [F.coalesce(x.between(r.low, r.high), F.lit(False)) for r, x in zip(rules, ratios, strict=True)]
    return reduce(and_, passed, F.lit(True))


BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict per document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and failed_rules. A null or empty text has no words and isn't kept.
    Where a column `lang` names a language without listed stop words, the rule on them
    doesn't apply. Repeated rows get equal reports; further columns of `docs` are ignored;
    an empty table gives no rows.
    """
    names = F.filter(F.array(*[F.when(~_verdict([r]), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    return _measured(docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"])).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(BASE_FAILED).alias("base_failed"),
        (~F.expr(BASE_FAILED) & _verdict(rules)).alias("kept"), names.alias("failed_rules"))


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of `docs`, with all their columns, that pass the base limits and every rule.

    Null and empty texts go, as they have fewer than ten words. Repeated rows stay or go
    together; an empty table stays empty.
    """
    # An exploded flag instead of a filter: a filter would be moved below the steps that
    # count, with all of them written out anew for every use.
    passed = F.when(~F.expr(BASE_FAILED) & _verdict(rules), F.array(F.lit(True))).otherwise(F.array())
    return _measured(docs).select("document", F.explode(passed)).select("document.*")
