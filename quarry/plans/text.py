"""Text-corpus jobs over ``documents.text``.

Words are split with built-in regex expressions and counted with partial aggregation,
so frequent words ("the") are combined inside each task before the shuffle.  Texts are
processed whole, never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokens, words
from quarry.operators.layout import cluster_by_size, initial_bucket, write_routed
from quarry.operators.ordering import top_k, top_n_per_group
from quarry.sources.files import scan_text, write_lines
from quarry.sources.tables import load_table

# Default stop words removed before ranking terms.
STOP_WORDS = ["the", "a", "an", "and", "or", "of", "to", "in", "is", "it"]

# Default watch list of sensitive words.
WATCH_LIST = ["password", "secret", "token", "hello", "world"]

_WORDS_SQL = r"""
w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\r\n]+')) AS word FROM documents WHERE text IS NOT NULL),
words AS (SELECT word FROM w WHERE word <> '')
"""


def _texts(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread_narrow=True).select(F.col("text").alias("value"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, count) over texts or lines; a word is a run of non-[space, tab, CR, LF]."""
    return lines.select(F.explode(words(F.col(text_col))).alias("word")).groupBy("word").agg(
        F.count("*").alias("count")
    )


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read text files as lines, count words, write ``word<TAB>count`` lines.

    Fails if ``output_path`` exists.  Returns the counts as a DataFrame.
    """
    counts = word_counts(scan_text(spark, input_path))
    write_lines(counts, output_path, mode="errorifexists")
    return counts


def word_count_job(spark, data_dir):
    return word_counts(_texts(spark, data_dir))


WORD_COUNT_SQL = "WITH " + _WORDS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY word"


def top_terms(lines: DataFrame, n: int = 50, stop_words: list[str] | None = None, text_col: str = "value") -> DataFrame:
    """The ``n`` most frequent punctuation-separated tokens after removing stop words."""
    stop = STOP_WORDS if stop_words is None else stop_words
    toks = lines.select(F.explode(tokens(F.col(text_col))).alias("word")).where(~F.col("word").isin(stop))
    counts = toks.groupBy("word").agg(F.count("*").alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("word")], n, "rank").select("rank", "word", "count")


def top_terms_job(spark, data_dir):
    return top_terms(_texts(spark, data_dir))


TOP_TERMS_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(text, '[\n ,.#/<>:\[\]()\-"+`]')) AS tok FROM documents
           WHERE text IS NOT NULL),
c AS (SELECT tok AS word, count(*) AS n FROM t
      WHERE tok <> '' AND tok NOT IN ('the', 'a', 'an', 'and', 'or', 'of', 'to', 'in', 'is', 'it') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS count
FROM c ORDER BY n DESC, word LIMIT 50
"""


def term_frequency(lines: DataFrame, target: str = "the", text_col: str = "value") -> DataFrame:
    """A 'given' row with the target's count (0 if absent) and a 'top' row per most frequent word."""
    counts = word_counts(lines, text_col)
    given = counts.agg(F.coalesce(F.sum(F.when(F.col("word") == target, F.col("count"))), F.lit(0)).alias("count"))
    given = given.select(F.lit("given").alias("role"), F.lit(target).alias("word"), F.col("count").cast("long"))
    best = counts.agg(F.max("count").alias("__max"))
    top = counts.join(best, F.col("count") == F.col("__max")).select(
        F.lit("top").alias("role"), "word", F.col("count").cast("long")
    )
    return given.unionByName(top)


def term_frequency_job(spark, data_dir):
    return term_frequency(_texts(spark, data_dir))


TERM_FREQUENCY_SQL = "WITH " + _WORDS_SQL + """,
c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT 'given' AS role, 'the' AS word, CAST(coalesce((SELECT n FROM c WHERE word = 'the'), 0) AS BIGINT) AS count
UNION ALL
SELECT 'top', word, CAST(n AS BIGINT) FROM c WHERE n = (SELECT max(n) FROM c)
"""


def document_keywords(documents: DataFrame, n: int = 5, known: int = 100_000) -> DataFrame:
    """The ``n`` words of each document that are frequent in it and rare in the others.

    A word's score is its count in the document times the logarithm of the number of documents
    with words over the number of those that have this word.  A word that every document has
    scores 0 and is left out.

    Texts are brought together by document once, and their words are counted there.  The
    ``known`` most widespread words, which make up most of a text, are scored in place, and only
    a document's best ``n`` of them go on, with all its rarer words, to be ranked together.
    """
    found = F.size(tokens(F.col("text")))
    with_words, words_in_all = documents.where(found > 0).agg(F.count_distinct("doc_id"), F.sum(found)).first()
    counts = (
        cluster_by_size(documents.select("doc_id", "text"), words_in_all or 0, "doc_id")
        .select("doc_id", F.explode(tokens(F.col("text"))).alias("word"))
        .groupBy("doc_id", "word").agg(F.count("*").alias("tf"))
    )
    spread_of_words = counts.groupBy("word").agg(F.count("*").alias("df"))
    score = F.round(F.col("tf") * F.ln(F.lit(with_words) / F.col("df")), 6)
    widespread = F.broadcast(top_k(spread_of_words, [F.col("df").desc(), F.col("word")], known, None))
    in_place = counts.join(widespread, "word", "left").withColumn("rare", F.col("df").isNull()).withColumn("score", score)
    order = Window.partitionBy("doc_id").orderBy("rare", F.col("score").desc(), "word")
    going_on = in_place.withColumn("place", F.row_number().over(order)).where(F.col("rare") | (F.col("place") <= n))
    scored = going_on.select("doc_id", "word", "tf").join(spread_of_words, "word").withColumn("score", score).where("score > 0")
    best = top_n_per_group(scored, ["doc_id"], [F.col("score").desc(), F.col("word")], n)
    return best.select("doc_id", "position", "word", "tf", "score")


def document_keywords_job(spark, data_dir):
    return document_keywords(load_table(spark, data_dir, "documents", spread_narrow=True))


DOCUMENT_KEYWORDS_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[\n ,.#/<>:\[\]()\-"+`]')) AS word FROM documents
           WHERE text IS NOT NULL),
c AS (SELECT doc_id, word, count(*) AS tf FROM t WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (SELECT doc_id, word, tf, round(tf * ln((SELECT count(DISTINCT doc_id) FROM c) / df), 6) AS score FROM c JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS position FROM s WHERE score > 0)
SELECT doc_id, CAST(position AS INTEGER) AS position, word, CAST(tf AS BIGINT) AS tf, score FROM r WHERE position <= 5
"""


def watchlist_hits(lines: DataFrame, watch_list: list[str] | None = None, text_col: str = "value") -> DataFrame:
    """Watch-list words found in the texts, with their number of occurrences.

    The list is applied as an ``IN`` filter right after splitting, so only matching
    words reach the aggregation.
    """
    wl = WATCH_LIST if watch_list is None else watch_list
    found = lines.select(F.explode(words(F.col(text_col))).alias("word")).where(F.col("word").isin(wl))
    return found.groupBy("word").agg(F.count("*").alias("hits"))


def watchlist_hits_job(spark, data_dir):
    return watchlist_hits(_texts(spark, data_dir))


WATCHLIST_HITS_SQL = "WITH " + _WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS hits FROM words
WHERE word IN ('password', 'secret', 'token', 'hello', 'world') GROUP BY word
"""


def word_count_by_initial(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Word counts with a bucket by initial: 'a_n', 'o_z' (ASCII, either case) or 'other'."""
    counts = word_counts(lines, text_col)
    return counts.withColumn("bucket", initial_bucket(F.col("word")))


def write_by_initial(counts: DataFrame, path: str) -> None:
    """Write the counts as one ``bucket=<name>/`` folder per bucket."""
    write_routed(counts, "bucket", path, fmt="parquet")


def word_count_by_initial_job(spark, data_dir):
    from quarry.session import work_path

    path = work_path(spark, "words_by_initial")
    write_by_initial(word_count_by_initial(_texts(spark, data_dir)), path)
    return spark.read.parquet(path).select("word", "count", "bucket")


WORD_COUNT_BY_INITIAL_SQL = "WITH " + _WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS count,
       CASE WHEN regexp_full_match(substr(word, 1, 1), '[A-Na-n]') THEN 'a_n'
            WHEN regexp_full_match(substr(word, 1, 1), '[O-Zo-z]') THEN 'o_z' ELSE 'other' END AS bucket
FROM words GROUP BY word
"""
