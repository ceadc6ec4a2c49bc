"""Rule-based text quality: one table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from unicodedata import normalize

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
# Frequent function words by language code.
FUNCTION_WORDS = {
    "en": "the of and to in a is that it was for on are with as at be this have from or by not",
    "de": "der die das und in den von zu mit ist im für auf ein eine dem des sich als auch",
    "fr": "le la les de des un une et est en que qui dans pour par sur au avec ce",
    "es": "el los las y en un una es por con para del al se su lo como",
    "vi": "và của là có được cho không các những một trong với này đã để người khi đến từ ở như tại về thì cũng đó ra vào còn nhưng",
    "pt": "de que do da em um uma para com não os as se na no por mais dos ao das",
    "it": "di che il la per un una in non del si con della sono da le dei nel alla più",
    "nl": "de het een van en in is dat op te zijn met voor niet aan er om ook als door",
    "sv": "och att det som en på är av för med den till inte om ett har de var jag",
    "da": "og at det er en til af på for med der den ikke som et har de var jeg",
    "no": "og at det er en til av på for med som den ikke et har de var jeg",
    "pl": "w na z do nie się to jest że od przez po jak ale dla za są oraz",
    "cs": "na se je že to do ve pro jako jsou by ale od za po který jeho",
    "ro": "și de în la cu nu pe să din care mai este un pentru sunt ca au fost",
    "hu": "az és hogy nem is egy ez meg de volt csak ki már mint vagy",
    "fi": "ja on ei se että oli hän mutta ovat kun niin myös joka tai ole",
    "tr": "ve bir bu da de için ile olarak çok daha olan gibi ne var sonra kadar",
    "id": "yang dan di ini dengan untuk dari dalam tidak pada itu adalah akan ke oleh",
    "ru": "и в не на что с по как это к из у от за для но же он было",
    "uk": "і в не на що з та до як це за від у для але він було про",
    "el": "και το να του η της με που την από για είναι τα στο οι των",
}
# Accented letters are written as one code point or as several. Of single letters only two count, since junk is full of them.
STOP_WORDS = sorted({normalize(form, w) for words in FUNCTION_WORDS.values() for w in words.split() for form in ("NFC", "NFD")
                     if len(w) > 1 or not w.isascii() or w in "ay"})

# Measure, smallest and largest value a kept text may have (None: no bound).
THRESHOLDS = [
    ("n_words", 50, None),
    ("mean_word_length", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.3),
    ("repeated_word_share", None, 0.5),
]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda p: F.flatten(F.zip_with(
            p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        # zip_with pads the shorter array, so the last comparison is with null and adds nothing.
        at = F.sort_array(F.array_distinct(twice))
        steps = bind(at, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))))
        total = F.aggregate(steps, F.lit(0), lambda s, x: s + x)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    windows = bind(words, lambda w: F.zip_with(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                                               F.slice(w, 3, F.size(w)), lambda x, c: F.xxhash64(x["a"], x["b"], c)))
    return F.when(F.size(words) < 4, 0).otherwise(bind(windows, lambda h: covered(F.slice(h, 1, F.size(h) - 2))))


def text_measures(text: Column) -> Column:
    """A struct of all measures of ``text`` (null: no words)."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def measured(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        chars = F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
        symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
        n_lines = F.size(lines)
        repeated_lines = n_lines - F.size(F.array_distinct(lines))
        repeated = _repeated_words(w)
        stops = F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))
        return F.struct(
            F.size(w).cast("long").alias("n_words"), chars.cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"), repeated.cast("long").alias("n_repeat_words"),
            (F.size(stops) / n).alias("stop_word_share"), n_lines.alias("n_lines"))

    return bind(words, measured)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judgement(text: Column, lang: Column, thresholds: list[tuple]) -> Column:
    """A struct of the measures of ``text`` and failed_rules, the names of those out of bounds."""
    listed = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(list(FUNCTION_WORDS))

    def judged(m: Column) -> Column:
        n = F.greatest(m["n_words"], F.lit(1))
        ratios = {
            "n_words": m["n_words"], "mean_word_length": m["word_chars"] / n, "symbols_per_word": m["n_symbols"] / n,
            "stop_word_share": F.when(listed, m["stop_word_share"]),
            "repeated_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), "repeated_word_share": m["n_repeat_words"] / n,
        }
        broken = []
        for name, low, high in thresholds:
            out = F.lit(False)
            out = out | (ratios[name] < low) if low is not None else out
            out = out | (ratios[name] > high) if high is not None else out
            broken.append(F.when(out, F.lit(name)))
        return F.struct(*[m[c].alias(c) for c in MEASURES], F.filter(F.array(*broken), lambda b: b.isNotNull()).alias("failed_rules"))

    return bind(text_measures(text), judged)


def quality_rules(documents: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """``documents`` (text, lang) with their measures and ``kept``: whether every threshold holds.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules (names of the measures out of bounds) and kept. A null or empty
    text has no words and fails. The share of stop words counts only where lang
    names a language that has a list; a text in another language, or an unknown
    one, is left to the other rules. Columns of those names in the input give way.
    No shuffle and no user function: the whole table of rules is one expression,
    so that a filter on ``kept``, which Spark moves below the projection,
    computes it once and not once for each measure.
    """
    rest = documents.drop(*MEASURES, "failed_rules", "kept", "_m")
    return rest.withColumn("_m", judgement(F.col("text"), F.col("lang"), thresholds)).select(
        *[F.col(f"`{c}`") for c in rest.columns], *[F.col(f"_m.{m}").alias(m) for m in MEASURES], F.col("_m.failed_rules").alias("failed_rules"),
        (F.size("_m.failed_rules") == 0).alias("kept"))
