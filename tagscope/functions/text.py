"""Title tokenizing and stop-word removal as JVM-side column expressions.

The tokenizer lower-cases a title and splits it at every single white-space
character (space, tab, line feed, vertical tab, form feed, carriage return).
Punctuation stays inside tokens, so ``c#``, ``c++`` and ``python?`` are words
of their own. The splitting is that of ``pyspark.ml.feature.Tokenizer``
(Java's ``String.split("\\s")``): leading and repeated separators give empty
tokens, trailing separators give none, ``''`` gives ``['']`` and a blank,
non-empty title gives ``[]``. A NULL title gives NULL instead of failing.
Lower-casing is Spark SQL's full Unicode lower-casing, including Unicode's
final-sigma rule; Java's ``String.toLowerCase`` (used by the ML Tokenizer)
tests final sigma differently in rare cases such as ``C-Σ``.

Stop words are removed with an array filter that keeps order and repeats, as
``pyspark.ml.feature.StopWordsRemover`` does; ``array_except`` would also drop
repeated words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords
# ("english") in Spark 4.1), in its own order. It keeps "using", "get", "use",
# "go", "r" and the empty token.
STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# One separator per white-space character, as Java's \s without the Unicode
# flag: space, \t, \n, \x0B, \f, \r. The no-break space is not among them.
SEPARATOR = r"\s"
_OTHER_BLANKS = "\t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case and split a string column into an array of tokens.

    Every white-space character is first mapped to a plain space, so the
    split is on one literal character and trailing separators come off with
    ``rtrim``: no regular expression runs per row.
    """
    text = _col(text)
    spaced = F.translate(F.lower(text), _OTHER_BLANKS, " " * len(_OTHER_BLANKS))
    # Java's split drops trailing empty strings; Spark's split keeps them, so
    # trailing separators are removed first.
    stripped = F.rtrim(spaced)
    return (
        F.when(text.isNull(), F.lit(None))
        .when((stripped == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Drop every token on the stop list, keeping order and repeats; NULL stays NULL."""
    stop = list(STOP_WORDS if stop_words is None else stop_words)
    return F.filter(_col(tokens), lambda w: ~w.isin(stop))


def is_stop_word(word: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """True for a word on the stop list; used after exploding, where it compiles to a hash-set lookup."""
    stop = list(STOP_WORDS if stop_words is None else stop_words)
    return _col(word).isin(stop)
