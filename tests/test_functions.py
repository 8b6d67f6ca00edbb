"""Column functions: tokenizer and stop words against Spark ML, calendar parts, number parsing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from tagscope.functions import STOP_WORDS, creation_parts, parse_number, remove_stop_words, tokenize

TITLES = [
    "a  b", " lead", "trail  ", "", "   ", "tab\there\nnl", "x\x0by", "nb\xa0sp",
    "python  vim - python", "The the THE", 'Java "final", java or C#', "c++ and C# in VB.NET?",
    "\r\nline\fbreaks\r", "ÜBER straße ΣΟΦΟΣ", "emoji 🙂 here", "i'm using it's", "x y ",
]


def test_stop_words_equal_spark_default(spark):
    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_matches_spark_ml(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TITLES)], "i int, title string")
    ours = {r.i: (r.words, r.tokens) for r in df.select(
        "i", tokenize("title").alias("words"), remove_stop_words(tokenize("title")).alias("tokens")).collect()}
    ml = Tokenizer(inputCol="title", outputCol="words").transform(df)
    ml = StopWordsRemover(inputCol="words", outputCol="tokens").transform(ml)
    for r in ml.collect():
        assert ours[r.i] == (r.words, r.tokens), repr(r.title)


def test_tokenizer_edge_cases(spark):
    expected = {
        "a  b": ["a", "", "b"], " lead": ["", "lead"], "trail  ": ["trail"], "": [""], "   ": [],
        "tab\there\nnl": ["tab", "here", "nl"], "x\x0by": ["x", "y"], "nb\xa0sp": ["nb\xa0sp"],
    }
    df = spark.createDataFrame([(t,) for t in expected] + [(None,)], "title string")
    got = {r.title: r.words for r in df.select("title", tokenize("title").alias("words")).collect()}
    for text, words in expected.items():
        assert got[text] == words
    assert got[None] is None


def test_stop_word_removal_keeps_order_repeats_and_empty_token(spark):
    df = spark.createDataFrame([("python  vim - python",), ("The the THE",), (None,)], "title string")
    got = [r.t for r in df.select(remove_stop_words(tokenize("title")).alias("t")).collect()]
    assert got == [["python", "", "vim", "-", "python"], [], None]


def test_calendar_parts_ignore_offsets_and_session_zone(spark):
    cases = {
        "2014-01-01T02:10:00Z": (2014, 1, 2),
        "2014-01-01T02:10:00+05:00": (2014, 1, 2),
        "2008-12-31T23:59:59-07:00": (2008, 12, 23),
        " 2014-01-01 ": (2014, 1, 0),
        "2016-02-29T00:00:00Z": (2016, 2, 0),
        "2012-03-11T02:30:00Z": (2012, 3, 2),
    }
    bad = ["2012-02-30", "2012-13-01T00:00:00Z", "2012-06-15 25:61:00", "2012-06-15T25:00:00Z",
           "2012-06-15T10:00:60Z", "0000-00-00T00:00:00Z", "NA", "", "yesterday", "2015/06/01 10:00", None]
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = spark.createDataFrame([(c,) for c in list(cases) + bad], "c string")
    got = {r.c: r.p for r in df.select("c", creation_parts("c").alias("p")).collect()}
    for text, (y, m, h) in cases.items():
        assert (got[text].valid, got[text].year, got[text].month, got[text].hour) == (True, y, m, h), text
    for text in bad:
        assert (got[text].valid, got[text].year, got[text].month, got[text].hour) == (False, None, None, None), text


def test_parse_number(spark):
    cases = {"12": 12.0, "-3": -3.0, " 7 ": 7.0, "3.5": 3.5, "1e3": 1000.0, "+4": 4.0,
             "NA": None, "": None, "n/a": None, "12a": None, "1,204": None, "12d": None, "Infinity": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_number("s").alias("v")).collect()}
    assert got == cases


# Capital sigma is left out here: Java's String.toLowerCase (used by the ML
# Tokenizer) applies its own final-sigma test, which differs from Unicode's
# Final_Sigma rule in cases like "C-Σ". Sigma is checked against the Unicode
# rule in test_capital_sigma_follows_unicode_final_sigma.
ALPHABET = "ab C#+.-?\"' \t\n\x0b\f\r\xa0İς🙂"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_tokenizer_matches_spark_ml_on_random_text(spark, titles):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    ours = {r.i: r.words for r in df.select("i", tokenize("title").alias("words")).collect()}
    ml = Tokenizer(inputCol="title", outputCol="words").transform(df).collect()
    assert all(ours[r.i] == r.words for r in ml)


def test_capital_sigma_follows_unicode_final_sigma(spark):
    cases = {"ΑΣ Β": ["ας", "β"], "AΣ": ["aς"], "Σ": ["σ"], "C-Σ": ["c-σ"], "ΣΑ": ["σα"], "xΣ.": ["xς."]}
    df = spark.createDataFrame([(t,) for t in cases], "title string")
    got = {r.title: r.words for r in df.select("title", tokenize("title").alias("words")).collect()}
    assert got == cases
