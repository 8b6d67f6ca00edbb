"""Ready-made jobs over an archive folder, one per published result.

Every job takes ``(spark, data_dir)``, reads the archive's tables from
``data_dir`` and returns the result as a DataFrame. Jobs whose result is a
reusable table (typed questions, tag assignments, tokens, tag lists joined to
questions, the quarantine of unreadable records) write it under the session's
shared folder and return the written table, so later steps read files
instead of recomputing the chain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators import bursts, communities, embeddings, languages, neighbours, prepare, profile, ranking, related, sessions, sketches, suggestions, tag_tree as trees, tags, title_phrases as phrases, topics, trends, words
from tagscope import streaming
from tagscope.functions.calendar import written_time
from tagscope.plans import sql, study
from tagscope.plans.archive import Archive
from tagscope.sources.sinks import fresh_path, write_table

RECENT_YEARS = (2013, 2014, 2015, 2016)


# Loading -------------------------------------------------------------------

def load_questions(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Type the raw question records and write them as the questions table.

    With ``strict`` the job fails on the first unreadable creation date or score.
    """
    typed = Archive(spark, data_dir).questions_with(*prepare.TYPED_COLUMNS, strict=strict)
    return write_table(typed, fresh_path(spark, "questions"))


def load_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw tag assignments, unchanged, into the tags table."""
    return write_table(Archive(spark, data_dir).tags, fresh_path(spark, "question_tags"))


def invalid_question_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unreadable question records to a quarantine table and return it."""
    bad = prepare.invalid_question_rows(Archive(spark, data_dir).raw_questions)
    return write_table(bad, fresh_path(spark, "invalid_questions"))


def duplicate_question_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with their number of copies."""
    return prepare.duplicate_question_records(Archive(spark, data_dir).raw_questions)


# Profile -------------------------------------------------------------------

def question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct ids and owners, and score statistics of the typed questions, in one row."""
    return profile.question_profile(Archive(spark, data_dir).questions)


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The creation years present in the archive (NULL when some dates are unreadable)."""
    return profile.distinct_years(Archive(spark, data_dir).questions)


def questions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's growth curve: questions per creation year."""
    return profile.questions_per_year(Archive(spark, data_dir).questions)


def questions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per (year, month) as written in the creation date."""
    return profile.questions_per_month(Archive(spark, data_dir).questions)


def questions_per_year_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per (year, hour of day) for every year, in one pass."""
    return profile.questions_per_year_hour(Archive(spark, data_dir).questions)


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per hour of day within each of the years 2013 to 2016."""
    return profile.hour_histogram(Archive(spark, data_dir).questions_with("year", "hour"), RECENT_YEARS)


def questions_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed questions of the years 2013 to 2016."""
    return profile.questions_in_years(Archive(spark, data_dir).questions_with(*prepare.TYPED_COLUMNS), RECENT_YEARS)


def score_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score count, mean, sample deviation, minimum and maximum per creation year."""
    return profile.score_summary_by_year(Archive(spark, data_dir).questions)


def questions_per_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per (year, weekday, hour of day), to show the weekly rhythm next to the daily one."""
    return profile.questions_per_weekday_hour(Archive(spark, data_dir).raw_questions)


def owner_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many owners of each first-question year ask again in each later year."""
    return profile.owner_retention_by_cohort(Archive(spark, data_dir).questions)


def closed_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's questions that were closed, from the raw closed dates."""
    return profile.closed_share_by_year(Archive(spark, data_dir).raw_questions)


def yearly_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest score reached in each creation year."""
    return profile.yearly_max_score(Archive(spark, data_dir).questions)


def owner_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 owners asking most, with their first and last active years."""
    return profile.owner_question_counts(Archive(spark, data_dir).questions, 20)


# Ranking -------------------------------------------------------------------

def top_scored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scored questions of the whole archive, ties by smaller id."""
    return ranking.top_scored_questions(Archive(spark, data_dir).questions_with("score", "title", "year"), 20)


def best_questions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's highest-scored questions, ties kept."""
    return ranking.best_questions_per_year(Archive(spark, data_dir).questions_with("score", "title", "year"))


def yearly_max_score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose score equals the maximum of any year (the uncorrelated IN reading)."""
    return ranking.yearly_max_score_matches(Archive(spark, data_dir).questions_with("score", "title", "year"))


# Title words ---------------------------------------------------------------

def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's lower-cased white-space tokens before stop-word removal."""
    return words.title_tokens(Archive(spark, data_dir).questions_with("title"))


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every title and write the tokens per question as a table."""
    return write_table(Archive(spark, data_dir).tokens, fresh_path(spark, "title_tokens"))


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title token occurrence with its 1-based position."""
    return words.word_occurrences(Archive(spark, data_dir).tokens)


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent title words over the whole archive."""
    return words.word_frequency(Archive(spark, data_dir).words("id"), 20)


def word_frequency_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent title words of each year."""
    return words.word_frequency_per_year(Archive(spark, data_dir).words(), 20)


def yearly_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens per year from 2008 to 2016, the denominator of keyword trends."""
    return words.yearly_token_totals(Archive(spark, data_dir).words(), trends.TREND_YEARS)


def vocabulary_size_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title words and token occurrences per year."""
    return words.vocabulary_size_per_year(Archive(spark, data_dir).words())


def new_words_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words first seen in each year, a measure of new topics."""
    return words.new_words_per_year(Archive(spark, data_dir).words())


def title_length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many content words titles carry, per year."""
    return words.title_length_by_year(Archive(spark, data_dir).tokens)


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words seen at least 5 times: the title-embedding vocabulary."""
    return words.title_vocabulary(Archive(spark, data_dir).words("id"), 5)


# Keyword trends ------------------------------------------------------------

def _trends(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return trends.term_trends(archive.words(), trends.listed_terms(archive.terms, list_name))


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and ranks of the language keywords in titles, per year, zeros included."""
    return _trends(spark, data_dir, "languages")


def editor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and ranks of the editor and IDE keywords in titles, per year, zeros included."""
    return _trends(spark, data_dir, "editors")


def term_count_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of the token sql in the titles of 2008."""
    return trends.term_count_in_year(Archive(spark, data_dir).words(), 2008, "sql")


def monthly_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language keyword occurrences per (year, month) that has questions, zeros included."""
    archive = Archive(spark, data_dir)
    terms = trends.collect_terms(archive.terms, "languages")
    return trends.monthly_term_counts(archive.questions_with("year", "month", "title"), terms)


def rising_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each language keyword's count, 2009 to 2016."""
    archive = Archive(spark, data_dir)
    return trends.rising_terms(archive.words(), trends.listed_terms(archive.terms, "languages"), range(2009, 2017))


def term_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language keyword's yearly count as a share of that year's title tokens."""
    archive = Archive(spark, data_dir)
    return trends.term_share_by_year(archive.words(), trends.listed_terms(archive.terms, "languages"))


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which title words were suddenly used far more than usual."""
    return bursts.keyword_bursts(Archive(spark, data_dir).words("year", "month"))


def owner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asker's questions in sessions, at most a day from one question to the next."""
    raw = Archive(spark, data_dir).raw_questions
    return sessions.owner_sessions(raw.select("id", "owner_user_id", written_time("creation_date").alias("asked")).distinct())


# Tags ----------------------------------------------------------------------

def _with_tags(archive: Archive) -> DataFrame:
    return tags.questions_with_tags(archive.questions, tags.tag_lists(archive.tags))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most used tags."""
    return tags.tag_popularity(Archive(spark, data_dir).tags, 20)


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags used at least 5 times: the tag-embedding vocabulary."""
    return tags.tag_vocabulary(Archive(spark, data_dir).tags, 5)


def tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's non-null tags, sorted, repeats kept: the tag-embedding sentences."""
    return tags.tag_lists(Archive(spark, data_dir).tags)


def questions_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach tag lists to the typed questions and write the joined table."""
    return write_table(_with_tags(Archive(spark, data_dir)), fresh_path(spark, "questions_with_tags"))


def load_tagged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed question with all its columns and its tag list, from a Parquet or CSV archive."""
    archive = Archive(spark, data_dir)
    return tags.attach_tags(archive.questions_with(*prepare.TYPED_COLUMNS), tags.tag_lists(archive.tags))


def untagged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed questions without any non-null tag."""
    archive = Archive(spark, data_dir)
    return tags.untagged_questions(archive.questions, archive.tags)


def orphan_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag rows pointing at question ids that have no question record."""
    archive = Archive(spark, data_dir)
    return tags.orphan_tag_rows(archive.raw_questions, archive.tags)


def tag_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions shared by each pair of different tags."""
    return tags.tag_pair_counts(Archive(spark, data_dir).tags)


def tag_pair_lift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how much more often than by chance two tags share a question."""
    return tags.tag_pair_lift_by_year(questions_with_tags(spark, data_dir))


def tag_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs that share questions far more often than chance, by lift."""
    return tags.tag_pair_lift(Archive(spark, data_dir).tags, 5)


def tag_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions carrying each tag, per year."""
    return tags.tag_trends_by_year(_with_tags(Archive(spark, data_dir)))


def top_tags_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most carried tags of each year."""
    return tags.top_tags_per_year(tags.tag_trends_by_year(_with_tags(Archive(spark, data_dir))), 10)


def tags_per_question_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many typed questions carry each number of distinct tags."""
    return tags.tags_per_question_histogram(_with_tags(Archive(spark, data_dir)))


def tag_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question counts and scores per tag."""
    return tags.tag_score_summary(_with_tags(Archive(spark, data_dir)))


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's highest-scored questions, ties kept."""
    return tags.top_questions_per_tag(_with_tags(Archive(spark, data_dir)))


def tag_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per year tagged with each language keyword, zeros included."""
    archive = Archive(spark, data_dir)
    return tags.tag_term_trends(_with_tags(archive), trends.listed_terms(archive.terms, "languages"))


def keyword_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well language keywords in titles agree with the questions' tags."""
    archive = Archive(spark, data_dir)
    return languages.keyword_tag_agreement(archive.tokens, _with_tags(archive), archive.terms)


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many askers move between languages from one year to the next."""
    archive = Archive(spark, data_dir)
    return languages.language_migration(archive.questions_with("owner_user_id", "year"), _with_tags(archive), archive.terms)


def title_words_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most frequent title words among each tag's questions."""
    archive = Archive(spark, data_dir)
    return tags.title_words_by_tag(archive.words("id"), archive.tags, 5)


def tag_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with its parent, root and depth in the trees from broad to special tags."""
    return trees.tag_tree(Archive(spark, data_dir).tags)


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with the community of tags that it is used with."""
    return communities.tag_communities(Archive(spark, data_dir).tags)


def title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often title words that belong together occur in each year; titles with phrases as single terms are written on the way."""
    return phrases.phrases_per_year(phrases.join_phrases(Archive(spark, data_dir).tokens))


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five tags for each question without any, learned from the titles of all others."""
    archive = Archive(spark, data_dir)
    tokens = write_table(archive.tokens, fresh_path(spark, "tokens"))
    untagged = tokens.join(tags.untagged_questions(tokens, archive.tags).select("id"), "id", "left_semi")
    return suggestions.suggest_tags(untagged, archive.tags, suggestions.tag_weights(tokens, archive.tags), 5)


def related_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five questions with the most similar titles for each question."""
    return related.related_questions(Archive(spark, data_dir).tokens, 5, 0.5)


# Embeddings ------------------------------------------------------------------

def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train title word vectors and write them as a table: word, vector."""
    trained = embeddings.title_word_vectors(Archive(spark, data_dir).tokens, **embeddings.DEFAULTS)
    return write_table(trained, fresh_path(spark, "title_word_vectors"))


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train tag vectors on each question's tag list and write them as a table: tag, vector."""
    lists = tags.tag_lists(Archive(spark, data_dir).tags)
    trained = embeddings.tag_vectors(lists, **embeddings.DEFAULTS)
    return write_table(trained, fresh_path(spark, "tag_vectors"))


def title_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar title words for each title probe term."""
    probes = [t for t, _ in trends.collect_terms(Archive(spark, data_dir).terms, "title_probes")]
    vectors = title_word_vectors(spark, data_dir)
    return embeddings.probe_neighbours(vectors, probes, 10, key="word", lower=True)


def tag_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar tags for each tag probe, used exactly as given."""
    probes = [t for t, _ in trends.collect_terms(Archive(spark, data_dir).terms, "tag_probes")]
    vectors = tag_vectors(spark, data_dir)
    return embeddings.probe_neighbours(vectors, probes, 10, key="tag", lower=False)


def all_title_word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-terms table: the ten nearest words of every title-vocabulary word."""
    return embeddings.all_neighbours(title_word_vectors(spark, data_dir), 10, key="word")


def all_tag_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-tags table: the ten nearest tags of every tag-vocabulary tag."""
    return embeddings.all_neighbours(tag_vectors(spark, data_dir), 10, key="tag")


def save_word_vectors(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Train both embeddings once and save their vectors; returns the folder that ``look_up_saved_words`` reads."""
    path = path or fresh_path(spark, "saved_vectors")
    embeddings.save_vectors(title_word_vectors(spark, data_dir), tag_vectors(spark, data_dir), path)
    return path


def look_up_saved_words(spark: SparkSession, data_dir: str, vectors: str | None = None, chosen: Iterable[str] | None = None) -> DataFrame:
    """The ten nearest words of each chosen word in the saved title and tag vectors.

    ``vectors`` is a folder that ``save_word_vectors`` wrote; with it, nothing is
    trained. Without it, both models are trained and saved first. The words
    default to all terms of the archive's keyword lists.
    """
    saved = spark.read.parquet(vectors or save_word_vectors(spark, data_dir))
    if chosen is None:
        asked = Archive(spark, data_dir).terms.select(F.col("term").alias("word"))
    else:
        asked = spark.createDataFrame([(w,) for w in chosen], "word string")
    return embeddings.look_up_words(saved, asked, 10)


def title_topics(spark: SparkSession, data_dir: str, count: int = 10, seed: int = 42) -> DataFrame:
    """The ten most probable words of each topic of the question titles."""
    archive = Archive(spark, data_dir)
    tokens = write_table(archive.tokens, fresh_path(spark, "tokens"))
    return topics.title_topics(tokens, words.title_vocabulary(archive.words("id")), count, seed=seed)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ten nearest stored vectors of every valid stored vector."""
    return neighbours.embedding_neighbours(Archive(spark, data_dir).embeddings, 10)


def approx_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest stored vectors, searched only within SimHash buckets."""
    return neighbours.approx_embedding_neighbours(Archive(spark, data_dir).embeddings, 10)


# Approximate summaries -------------------------------------------------------

def approx_distinct_owners_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct askers per year (HyperLogLog++)."""
    return sketches.approx_distinct_owners_per_year(Archive(spark, data_dir).questions)


def approx_distinct_words_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct title words per year (HyperLogLog++)."""
    return sketches.approx_distinct_words_per_year(Archive(spark, data_dir).words())


def approx_score_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th score percentiles per year."""
    return sketches.approx_score_quantiles_by_year(Archive(spark, data_dir).questions)


def approx_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 20 most frequent title words from a frequent-items sketch."""
    return sketches.approx_word_frequency(Archive(spark, data_dir).words("id"), 20)


# Streaming ---------------------------------------------------------------------
# Each job streams the archive's raw files until everything present has been
# processed (an available-now trigger), then returns the table it maintains.
# A long-running deployment uses the same functions with a processing-time
# trigger and the same checkpoint folder, and resumes from it after a stop.

def stream_load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arriving question records into the typed questions table, each id once."""
    archive = Archive(spark, data_dir)
    table, checkpoint = fresh_path(spark, "questions_stream"), fresh_path(spark, "questions_stream_checkpoint")
    raw = streaming.raw_question_stream(spark, archive.path("questions"))
    streaming.load_question_stream(raw, table, checkpoint).awaitTermination()
    return spark.read.schema(_TYPED_SCHEMA).parquet(table)


_TYPED_SCHEMA = "id bigint, owner_user_id bigint, title string, score double, year int, month int, hour int"


def _run_counts(spark: SparkSession, counts: DataFrame, name: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    table, checkpoint = fresh_path(spark, name), fresh_path(spark, f"{name}_checkpoint")
    streaming.write_count_updates(counts, table, checkpoint, keys).awaitTermination()
    return streaming.read_current_counts(spark, table, keys, values, schema)


def stream_questions_per_year_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running questions per (year, hour) over arriving records, each id counted once."""
    raw = streaming.raw_question_stream(spark, Archive(spark, data_dir).path("questions"))
    counts = streaming.year_hour_counts(streaming.typed_question_stream(raw))
    return _run_counts(spark, counts, "year_hour_counts", ["year", "hour"], ["questions"],
                       "year int, hour int, questions bigint")


def stream_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running occurrences of every title word over arriving records, each id counted once."""
    raw = streaming.raw_question_stream(spark, Archive(spark, data_dir).path("questions"))
    counts = streaming.word_counts(streaming.typed_question_stream(raw))
    return _run_counts(spark, counts, "word_counts", ["word"], ["occurrences"], "word string, occurrences bigint")


def stream_tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running uses of every tag over arriving tag rows."""
    raw = streaming.raw_tag_stream(spark, Archive(spark, data_dir).path("question_tags"))
    return _run_counts(spark, streaming.tag_counts(raw), "tag_counts", ["tag"], ["uses"], "tag string, uses bigint")


def stream_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly language keyword counts and ranks kept current over arriving records."""
    archive = Archive(spark, data_dir)
    terms = trends.collect_terms(archive.terms, "languages")
    raw = streaming.raw_question_stream(spark, archive.path("questions"))
    counts = streaming.term_year_counts(streaming.typed_question_stream(raw), [t for t, _ in terms], trends.TREND_YEARS)
    current = _run_counts(spark, counts, "language_counts", ["year", "term"], ["occurrences"],
                          "year int, term string, occurrences bigint")
    completed = trends.complete_term_counts(current, terms, trends.TREND_YEARS)
    return trends.rank_terms(completed).select("year", "term", "occurrences", "rank")


# Whole study and ad-hoc SQL ----------------------------------------------------

def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole study and return the manifest of written results."""
    return study.full_analysis_run(spark, data_dir)


def run_sql_on_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uncorrelated yearly-best statement in SQL over the typed questions view."""
    return sql.run_sql_on_questions(spark, data_dir)
