"""Quality rules that look at lines first and at whole documents after.

Each line is judged alone: does it end like a sentence, is it a menu, is it boilerplate, did
the document say it before? Lines that fail are removed. A document goes only if too little
of it is left, or if its words as a whole are too few or too repetitive. Everything is
computed inside a row by SQL functions: nothing is shuffled, and a long text needs memory
in proportion to its own length only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8  # words; a window found twice in a text is a repetition
MAX_REPEATED_PERCENT = 30
MIN_LEFT_PERCENT = 50  # characters that must be left once failed lines are removed

LONG_LINE = 12  # words from which a line may end without punctuation, as wrapped text does
SENTENCE_END = r"[.!?:;,…。！？][)\]\"'»”’]*\s*$"
MENU_MARKS, MENU_ENTRIES = "|»›•", 4
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|we use cookies"
    r"|enable javascript|licensed under|public license|sign (in|up) to|click here|lorem ipsum)\b"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than white space."""
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _covered(starts: Column) -> Column:
    """How many words the windows that begin at the ascending ``starts`` cover."""
    gaps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1), lambda b, a: b - a)
    return F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + F.least(gap, F.lit(WINDOW)))


def repeated_words(word: Column) -> Column:
    """How many of the words lie in a window of WINDOW words that the text has twice or more."""

    def starts(hashes: Column) -> Column:
        """Starts of the windows whose hash occurs again, from neighbours in sorted order."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            placed,
            lambda s: F.array_sort(
                F.filter(
                    F.transform(
                        s,
                        lambda x, i: F.when(
                            F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]), x["i"]
                        ),
                    ),
                    lambda i: i.isNotNull(),
                )
            ),
        )

    return let(
        word,
        lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(
            let(
                F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW))),
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(starts(h), _covered)),
            )
        ),
    )


def fails(line: Column) -> Column:
    """Whether a line that has words is no running text."""
    spaced = F.translate(line, SPACES, " " * len(SPACES))
    short = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) < LONG_LINE - 1
    menu = F.length(line) - F.length(F.translate(line, MENU_MARKS, "")) >= MENU_ENTRIES - 1
    return (short & ~line.rlike(SENTENCE_END)) | menu | (line.rlike(BOILERPLATE) & (F.length(line) < 300))


def measures(text: Column) -> Column:
    """All measures of a text as one struct; see ``cleaned``."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    whole = let(
        words(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    by_line = let(
        lines,
        lambda every: let(
            F.array_distinct(every),
            lambda own: F.struct(
                (F.size(every) - F.size(own)).cast("long").alias("n_dup_lines"),
                F.array_join(F.filter(own, lambda line: ~fails(line)), "\n").alias("clean_text"),
            ),
        ),
    )
    sizes = F.struct(
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )

    def verdict(m: Column) -> Column:
        n, repeated, chars = m["whole"]["n_words"], m["whole"]["n_repeat_words"], m["sizes"]["word_chars"]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        left = 100 * F.length(F.translate(m["by_line"]["clean_text"], SPACES, "")) >= MIN_LEFT_PERCENT * chars
        return F.struct(
            n.alias("n_words"),
            chars.alias("word_chars"),
            m["sizes"]["n_symbols"].alias("n_symbols"),
            m["by_line"]["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & left).alias("kept"),
            m["by_line"]["clean_text"].alias("clean_text"),
        )

    return let(F.struct(whole.alias("whole"), by_line.alias("by_line"), sizes.alias("sizes")), verdict)


def cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with a struct column ``measures`` added; one of that name is replaced.

    It holds, for the whole text: n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with words equal to an earlier line), n_repeat_words, base_failed
    (too few or too repetitive words), kept (not base_failed, and enough of the text's
    characters are left in clean_text) and clean_text (the text without failed lines and
    without lines that repeat an earlier one). A NULL text counts as an empty one, which is
    not kept. The struct comes out of a generator, so that it is computed once per row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        *(docs[c] for c in docs.columns if c != "measures"), F.explode(F.array(measures(text))).alias("measures")
    )


def quality(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of ``cleaned``, one row per row of ``docs`` (doc_id, text)."""
    return cleaned(docs.select("doc_id", "text")).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "measures.base_failed", "measures.kept",
    )
