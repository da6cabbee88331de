"""Line-first cleaning of web text, in built-in DataFrame functions only.

Every line is judged on its own: does it end like a sentence or a heading, is it
a row of links or menu words, is it known boilerplate?  Lines that fail are
removed, and a document is rejected if it loses too much of its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words end at these characters only.
SPACE = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
#: Lines with such phrases are notices of a site, not text (matched in lower case).
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "follow us on",
    "log in to comment", "lorem ipsum", "powered by", "privacy policy", "share this", "sign up for our newsletter",
    "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
)
#: Menu lines list short entries between such separators.
MENU_SEPARATORS = "|»›·•>"
MENU_ENTRIES = 4
#: A line of few words that ends like no sentence, and begins like no list item, may be a menu entry; so many of
#: them in a row are a menu.
ENTRY_WORDS, MENU_LINES = 3, 5
LIST_MARKS, SENTENCE_ENDS = "-*•–(0-9", ".!?:;,…\"'”’»)"
#: A line that has at least so many of these words, and hardly any others, is a menu too (in lower case).
MENU_WORDS = (
    "about", "account", "blog", "cart", "contact", "faq", "help", "home", "login", "logout", "menu", "news", "next",
    "previous", "products", "register", "search", "services", "shop", "sitemap", "support", "us",
)
LEAST_MENU_WORDS = 4
#: A line is noise if more than this share of its characters are symbols.
SYMBOL_SHARE = 0.1
#: A document is rejected if more than this share of its word characters goes.
LOST_SHARE = 0.3
LEAST_WORDS, REPEAT_WINDOW, REPEAT_PERCENT = 20, 8, 30


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def _boilerplate(low: Column) -> Column:
    return reduce(Column.__or__, (low.contains(phrase) for phrase in BOILERPLATE))


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


#: Lines that consist of menu words, and lines that may be single entries.
_MENU_LINE = f"(?i)^[{SPACE}]*((" + "|".join(MENU_WORDS) + f")([{SPACE}]+|$)){{{LEAST_MENU_WORDS},}}$"
_ENTRY = (f"^[{SPACE}]*(?![{LIST_MARKS}])[^{SPACE}]++([{SPACE}]++[^{SPACE}]++){{0,{ENTRY_WORDS - 1}}}+"
          f"(?<![{SENTENCE_ENDS}])[{SPACE}]*$")


def _without_menus(lines: Column) -> Column:
    """Lines without runs of at least ``MENU_LINES`` menu entries."""
    marks = F.array_join(F.transform(lines, lambda line: F.when(line.rlike(_ENTRY), "e").otherwise("t")), "")
    run = "e" * MENU_LINES

    def in_run(at: Column) -> Column:
        first = F.greatest(at - (MENU_LINES - 2), F.lit(1))
        return F.substring(marks, first, at + MENU_LINES + 1 - first).contains(run)

    return F.when(marks.contains(run), F.filter(lines, lambda line, at: ~in_run(at))).otherwise(lines)


def passing_text(text: Column, low: Column, lines: Column) -> Column:
    """A text (``low``: in lower case, ``lines``: taken apart) without the lines that break a rule.

    The rules are on punctuation, navigation and boilerplate.  A text that holds neither such a
    character nor such a phrase nor enough short lines keeps all lines unseen.
    """
    def passes(line: Column) -> Column:
        symbols = _count(line, SYMBOLS) > SYMBOL_SHARE * F.length(line)
        menu = (_count(line, MENU_SEPARATORS) >= MENU_ENTRIES - 1) | line.rlike(_MENU_LINE)
        return ~(symbols | menu | _boilerplate(F.lower(line)))

    suspect = text.rlike(f"[{SYMBOLS}{MENU_SEPARATORS}]") | _boilerplate(low) | text.rlike("(?m)" + _MENU_LINE)
    rest = F.when(suspect, F.filter(lines, passes)).otherwise(lines)
    return F.when(suspect | (F.size(lines) >= MENU_LINES), F.array_join(_without_menus(rest), "\n")).otherwise(text)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge documents line by line.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words``, ``base_failed`` (too
    few words, or too many repeated ones), ``clean_text`` (the lines that pass,
    in order), ``lost_share`` (of the word characters) and ``kept``.

    A null or empty text has no words and fails.  Columns of these names are
    replaced; others, and repeated rows, stay as they are.
    """
    width = REPEAT_WINDOW
    text = F.coalesce("text", F.lit(""))
    base = docs.withColumn("_words", words_of(F.col("text")))
    base = base.withColumns({"_lines": F.split(text, "\n"), "_low": F.lower(text)})
    base = base.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "_wordy": F.filter("_lines", lambda x: x.rlike(f"[^{SPACE}]")),
        "clean_text": passing_text(text, F.col("_low"), F.col("_lines")),
    })
    # Hashes of windows of 2, 4 and 8 words, each made from two of half the width.
    base = base.withColumn("_windows", F.transform("_words", lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):
        base = base.withColumn("_windows", F.zip_with(
            "_windows", F.slice("_windows", half + 1, F.greatest(F.size("_words"), F.lit(1))),
            lambda x, y: F.xxhash64(x, y)))
    base = base.withColumn("_windows", F.slice("_windows", 1, F.greatest(F.size("_words") - (width - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    base = base.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    base = base.withColumn("_starts", F.array_sort(F.transform(F.filter("_sorted", lambda x, k: (
        (F.get("_sorted", k - 1).h == x.h) | (F.get("_sorted", k + 1).h == x.h))), lambda x: x.i)))
    covered = F.aggregate(
        F.transform("_starts", lambda at, k: F.least(
            F.lit(width), F.coalesce(F.get("_starts", k + 1) - at, F.lit(width)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    base = base.withColumns({
        "n_dup_lines": (F.size("_wordy") - F.size(F.array_distinct("_wordy"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    })
    left = F.when(F.col("clean_text") == text, F.col("word_chars")).otherwise(
        F.length(F.regexp_replace("clean_text", f"[{SPACE}]+", "")))
    base = base.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")),
        "lost_share": F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(F.lit(0.0)),
    })
    base = base.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= LOST_SHARE))
    return base.drop("_words", "_lines", "_low", "_wordy", "_windows", "_sorted", "_starts")
