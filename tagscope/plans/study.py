"""The whole study end to end: load, profile, rank, count, trend and embed, writing every result.

The expensive intermediates are computed once and written, then every later
step reads them back: typed questions, tag assignments and title tokens.
Writing them cuts the lineage, so a lost executor costs a re-read of files,
not a re-run of parsing and tokenizing, and the word counts explode the
stored token lists instead of tokenizing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators import embeddings, profile, ranking, tags, trends, words
from tagscope.operators.prepare import TYPED_COLUMNS
from tagscope.plans.archive import Archive
from tagscope.sources.sinks import fresh_path, write_table

RECENT_YEARS = (2013, 2014, 2015, 2016)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 42,
    word2vec_partitions: int | None = None,
) -> DataFrame:
    """Run every step over the archive in ``data_dir`` and write each result under ``out_dir``.

    ``word2vec_partitions`` tasks train each embedding, by default as many as
    the session runs at once. Returns a manifest: one row per written result
    with its name, path and row count.
    """
    out_dir = (out_dir or fresh_path(spark, "study")).rstrip("/")
    archive = Archive(spark, data_dir)
    manifest: list[tuple[str, str, int]] = []

    def save(name: str, df: DataFrame, by_year: bool = False) -> DataFrame:
        path = f"{out_dir}/{name}"
        written = write_table(df, path, partition_by=["year"] if by_year else None)
        manifest.append((name, path, written.count()))
        return written

    # Questions and tokens are stored by year, so the per-year steps below read
    # only the year folders they ask for.
    questions = save("questions", archive.questions_with(*TYPED_COLUMNS), by_year=True)
    question_tags = save("question_tags", archive.tags)
    tokens = save("title_tokens", words.tokenize_titles(questions), by_year=True)
    terms = archive.terms
    occurrences = tokens.select("id", "year", F.explode("tokens").alias("word"))

    save("question_profile", profile.question_profile(questions))
    save("questions_per_year", profile.questions_per_year(questions))
    save("top_scored_questions", ranking.top_scored_questions(questions, 20))
    save("best_questions_per_year", ranking.best_questions_per_year(questions))
    save("yearly_max_score_matches", ranking.yearly_max_score_matches(questions))
    save("hour_histogram", profile.hour_histogram(questions, RECENT_YEARS))
    save("word_frequency", words.word_frequency(occurrences, 20))
    save("yearly_token_totals", words.yearly_token_totals(occurrences, trends.TREND_YEARS))
    save("language_trends", trends.term_trends(occurrences, trends.listed_terms(terms, "languages")))
    save("editor_trends", trends.term_trends(occurrences, trends.listed_terms(terms, "editors")))
    save("tag_popularity", tags.tag_popularity(question_tags, 20))
    lists = save("tag_lists", tags.tag_lists(question_tags))

    params = {**embeddings.DEFAULTS, "seed": seed, "num_partitions": word2vec_partitions}
    title_vectors = save("title_word_vectors", embeddings.title_word_vectors(tokens, **params))
    tag_vectors = save("tag_vectors", embeddings.tag_vectors(lists, **params))
    title_probes = [t for t, _ in trends.collect_terms(terms, "title_probes")]
    tag_probes = [t for t, _ in trends.collect_terms(terms, "tag_probes")]
    save("title_neighbours", embeddings.probe_neighbours(title_vectors, title_probes, 10, key="word", lower=True))
    save("tag_neighbours", embeddings.probe_neighbours(tag_vectors, tag_probes, 10, key="tag", lower=False))

    return spark.createDataFrame(manifest, "result string, path string, rows bigint")
