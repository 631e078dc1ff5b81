"""Quality rules: a table of thresholds compiled into one projection over the documents.

Every measure is a Spark expression on the document's own text, so the whole table of
rules runs in a single pass, without a shuffle and without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import let

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of languages in Latin letters.
STOP_WORDS = {
    "English": "the of and to in a is that it was for with on as",
    "German": "der die das und ist in den von zu mit ein eine auf für",
    "French": "le la les de des et un une que est en dans pour qui",
    "Spanish": "el los las y que se del por con para una es lo",
    "Italian": "il di che e è un per non sono della nel",
    "Portuguese": "o os do da em não uma com para no na",
    "Dutch": "de het een en van dat niet op te zijn",
    "Polish": "i w na z się nie do że jest to",
    "Czech": "a v na se je že s z do to",
    "Swedish": "och att det som en på är av för med",
    "Danish": "og at det er en til på af som med",
    "Finnish": "ja on ei se että hän oli mutta ovat",
    "Hungarian": "a az és hogy nem is egy volt",
    "Romanian": "și de la în cu nu care pe este",
    "Turkish": "ve bir bu da de için ile çok olarak",
    "Indonesian": "yang dan di itu dengan untuk dari ini",
}
LATIN_RUN = "[A-Za-z]++"

#: Measure, least and greatest value of a document that is kept (None: no bound).
THRESHOLDS = [
    ("n_words", 50, None),                 # too short to learn from
    ("word_length", 2, 15),                # mean characters in a word: digits, codes, joined words
    ("symbol_ratio", None, 0.25),          # symbols for each word: markup and junk
    ("stop_word_ratio", 0.04, None),       # running text has function words (null in other scripts)
    ("duplicate_line_ratio", None, 0.5),   # lines equal to an earlier one
    ("ellipsis_line_ratio", None, 0.5),    # lines that break off
    ("bullet_line_ratio", None, 0.9),      # lists
    ("repeat_word_ratio", None, 0.5),      # words inside repeated phrases
]


def repeated_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a window of ``width`` words found at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the positions of those are
    sorted again, and each covers the words up to the next one, ``width`` at most. This
    takes n log n steps, however often a text repeats itself.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("hash"), i.alias("at")))

    def starts(ordered: Column) -> Column:
        # A null neighbour (before the first or after the last) must not hide an equal one.
        near = lambda x, i: (F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
                             | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)))
        return F.sort_array(F.transform(F.filter(ordered, near), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        each = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(width)), F.lit(width)))
        return F.aggregate(each, F.lit(0).cast("long"), lambda a, b: a + b)

    count = let(F.sort_array(windows), lambda ordered: let(starts(ordered), covered))
    return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules refer to; a null text is an empty one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(BLANKS))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.withColumns({
        "_words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANK_RUN)),
        "_lines": lines,
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
    })
    words, lines = F.col("_words"), F.col("_lines")
    stop_words = sorted({word for listed in STOP_WORDS.values() for word in listed.split()})
    counted = split.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))),
        "_ellipses": F.size(F.filter(lines, lambda x: x.endswith("...") | x.endswith("…"))),
        "_bullets": F.size(F.filter(lines, lambda x: F.btrim(x, F.lit(BLANKS)).rlike("^[-*•]"))),
    })
    of_words = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    of_lines = lambda c: F.col(c) / F.greatest(F.size(lines), F.lit(1))
    return counted.withColumns({
        "word_length": of_words("word_chars"),
        "symbol_ratio": of_words("n_symbols"),
        # Where most words have no Latin letter, the lists say nothing about the text.
        "stop_word_ratio": F.when(2 * F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(LATIN_RUN)) >= F.col("n_words"),
                                  of_words("_stop_words")),
        "duplicate_line_ratio": of_lines("n_dup_lines"),
        "ellipsis_line_ratio": of_lines("_ellipses"),
        "bullet_line_ratio": of_lines("_bullets"),
        "repeat_word_ratio": of_words("n_repeat_words"),
    }).drop("_words", "_lines", "_stop_words", "_ellipses", "_bullets")


def compile_rules(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """The names of the rules that a measured document breaks; a null measure breaks none."""
    broken = []
    for name, least, most in thresholds:
        outside = F.lit(False)
        if least is not None:
            outside = outside | (F.col(name) < least)
        if most is not None:
            outside = outside | (F.col(name) > most)
        broken.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def apply_quality_rules(docs: DataFrame, thresholds=None, text: str = "text") -> DataFrame:
    """Add each document's measures, ``broken_rules`` and ``kept`` (no rule broken).

    A null or empty text has no words and breaks the rule on length. Repeated rows are
    judged alike. Columns that have the names of the measures are replaced.
    """
    return (measure(docs, text).withColumn("broken_rules", compile_rules(THRESHOLDS if thresholds is None else thresholds))
            .withColumn("kept", F.size("broken_rules") == 0))
