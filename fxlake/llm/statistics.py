"""Text statistics that the quality operators judge documents by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.llm.text import let, spaced_words

WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Size-free measures; thresholds learned on one corpus hold for texts of any length.
RATIOS = ("mean_word_chars", "symbol_share", "repeat_share", "dup_line_share", "distinct_share",
          "upper_share", "digit_share", "stop_share", "exclaim_share", "words_per_line", "log_words")


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that the array holds twice or more.

    Windows are compared by 64-bit hash.  Most texts repeat none, which a hash
    set shows at once; for the others, sorting (hash, position) pairs brings
    equal windows together in n log n steps.
    """
    def window(word, i):
        return F.xxhash64(word, *[F.get(words, i + j) for j in range(1, size)])

    def repeated(pairs):
        def same(x, i):
            return F.coalesce(x["h"] == F.get(pairs, i)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                        lambda x: x["i"]))

    def covered(starts):
        steps = F.transform(starts, lambda s, k: F.least(F.get(starts, k + 1) - s, F.lit(size)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(hashes):
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(pairs, repeated), covered))

    whole = F.greatest(F.size(words) - (size - 1), F.lit(0))
    return let(F.slice(F.transform(words, window), F.lit(1), whole), count)


def text_statistics(text: Column) -> Column:
    """A struct of :data:`COUNTS` (long) and :data:`RATIOS` (double) over the whole text.

    NULL text counts as empty; every ratio of an empty text is 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words):
        n = F.size(words).cast("long")
        return F.struct(
            n.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.array_distinct(words)).alias("distinct"),
            F.size(lines).alias("lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("upper"),
            F.regexp_count(text, F.lit(r"[0-9]")).alias("digits"),
            F.regexp_count(text, F.lit(r"[.?]")).alias("stops"),
            F.regexp_count(text, F.lit("!")).alias("exclaims"))

    def with_ratios(s):
        share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
        ratios = {
            "mean_word_chars": share(s["word_chars"], s["n_words"]),
            "symbol_share": share(s["n_symbols"], s["word_chars"]),
            "repeat_share": share(s["n_repeat_words"], s["n_words"]),
            "dup_line_share": share(s["n_dup_lines"], s["lines"]),
            "distinct_share": share(s["distinct"], s["n_words"]),
            "upper_share": share(s["upper"], s["word_chars"]),
            "digit_share": share(s["digits"], s["word_chars"]),
            "stop_share": share(s["stops"], s["n_words"]),
            "exclaim_share": share(s["exclaims"], s["n_words"]),
            "words_per_line": share(s["n_words"], s["lines"]),
            "log_words": F.log1p(s["n_words"].cast("double")),
        }
        return F.struct(*[s[c].alias(c) for c in COUNTS], *[ratios[c].alias(c) for c in RATIOS])

    return let(let(spaced_words(text), measured), with_ratios)
