"""Quality rules: a table of thresholds on ratios of a text, evaluated in one projection.

``RULES`` names a measure and the range that an acceptable text keeps to. The table is
compiled into column expressions, so all rules are judged in a single pass over the text
inside the JVM; adding a rule means adding a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"

#: Frequent function words of the supported languages.
STOP_WORDS = {
    "en": "a and are as at be by for from had has have he her his in is it not of on or that the they this to was were which with you",
    "fr": "au avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour qui que se son sur un une vous",
    "de": "als auch auf aus das dem den der des die ein eine er es für ich im in ist mit nicht sich sie sind und von war wird zu",
    "es": "como con de del el en es esta la las lo los más no para pero por que se sin sobre su sus un una y",
}

#: Measure, least and greatest accepted value (None: no bound).
RULES: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("repeated_word_share", None, 0.5),
    ("mean_word_length", 2, 14),
    ("symbols_per_word", None, 0.1),
    ("shouts_per_word", None, 0.2),
    ("stop_word_share", 0.03, None),
    ("duplicate_line_share", None, 0.5),
]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more.

    Windows are sorted by the upper bits of a hash with their position in the lower ones;
    only windows whose neighbour agrees there are compared by their words.
    """
    low = (1 << 30) - 1
    window = lambda w, i: [F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)]
    beside = lambda values, j, same: F.coalesce(same(F.get(values, j - 1)), F.lit(False)) | F.coalesce(same(F.get(values, j + 1)), F.lit(False))
    places = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = lambda w: F.sort_array(F.transform(places, lambda i: F.xxhash64(*window(w, i)).bitwiseAND(~low).bitwiseOR(i.cast("long"))))
    likely = lambda s: F.filter(s, lambda x, j: beside(s, j, lambda y: F.shiftright(x, 30) == F.shiftright(y, 30)))
    worded = lambda s: F.sort_array(F.transform(likely(s), lambda x: _window_at(words, x.bitwiseAND(low).cast("int"), window)))
    repeated = lambda t: F.sort_array(F.transform(F.filter(t, lambda x, j: beside(t, j, lambda y: x["words"] == y["words"])), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = lambda at: F.aggregate(at, start, lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")))["n"]
    return F.when(F.size(words) < 4, 0).otherwise(_bind(hashed(words), lambda s: _bind(worded(s), lambda t: covered(repeated(t)))))


def _window_at(words: Column, i: Column, window: Callable) -> Column:
    return F.struct(F.concat_ws(" ", *window(words, i)).alias("words"), i.alias("at"))


def _counts(text: Column, words: Column) -> Column:
    stop_words = sorted({w for group in STOP_WORDS.values() for w in group.split()})
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_shouts": F.regexp_count(text, F.lit(r"[!?]{2,}")),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))),
        "n_lines": F.size(lines),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(words),
    }
    return F.struct(*[value.cast("long").alias(name) for name, value in counts.items()])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts of each text, and the ratios that ``RULES`` names.

    A null text has no words and no lines; ratios of a text without words are 0. The counts
    leave a generator, which keeps the optimizer from repeating their work in later filters.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.inline(F.array(_bind(_words(text), lambda words: _counts(text, words)))))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select(
        "*",
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_shouts", "n_words").alias("shouts_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
    )


def judge(docs: DataFrame, rules: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """:func:`measure`, with ``broken`` (names of the rules a text breaks) and ``kept`` (none).

    Rows are judged one by one: repeated rows get equal answers and no row is lost.
    """
    checks = []
    for name, least, most in RULES if rules is None else rules:
        value = F.col(name)
        wrong = (F.lit(False) if least is None else value < least) | (F.lit(False) if most is None else value > most)
        checks.append(F.when(wrong, F.lit(name)))
    broken = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return measure(docs).withColumn("broken", broken).withColumn("kept", F.size("broken") == 0)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    whole = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    return judge(whole.withColumnRenamed("document", "doc_id")).where("kept").select("doc_id.*")
