"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse.llm import (
    chat_trees,
    decontamination,
    language_model,
    licences,
    line_frequency,
    mixing,
    repeated_spans,
    secret_scan,
    simhash,
    wrappers,
)
from intakehouse.llm.chat_digests import summarize

# DuckDB SQL equivalent of ``line_quality``. Assumes unique document ids.
LINE_QUALITY_SQL = r"""
WITH docs AS (
  SELECT doc_id, source, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
lines AS (
  SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
         lower(trim(regexp_replace(line, '\PL+', ' ', 'g'))) AS letters
  FROM (
    SELECT doc_id, source, md5(body) AS copy, unnest(string_split(body, chr(10))) AS line FROM docs
  )
),
marked AS (
  SELECT *,
    letters != '' AND count(DISTINCT copy) OVER (PARTITION BY source, letters) > 10 AS removed
  FROM lines
),
by_line AS (
  SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
         sum(if(removed, 0, n_words))::BIGINT AS n_kept_words,
         count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines
  FROM marked GROUP BY doc_id
),
windows AS (
  SELECT doc_id, place, list(word) OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
repeats AS (
  SELECT doc_id, count(DISTINCT place + step) AS covered
  FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
       range(5) AS steps(step)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_kept_words >= 10 AND 4 * n_kept_words >= n_words AS kept,
       n_removed_lines, n_kept_words
FROM docs JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Encode the turns as prefix trees, then decode and summarize each conversation."""
    return summarize(chat_trees.decode_conversations(chat_trees.format_trees(turns)))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by duplicate 400-byte substrings and hash the remainder.

    The last two columns report coverage by duplicate 50-word passages. These can be shorter than
    400 bytes, so they are counted separately, whether or not the substrings also cover them.
    """
    docs = read(spark, data_dir, "documents")
    return repeated_spans.remove_repeats(
        docs, min_words=repeated_spans.PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_bytes") - F.octet_length("without_passages")).alias(
            "n_passage_bytes"
        ),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of known-pattern matches, and all spans.

    Spans cover the full match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def to_sortable_span(span: Column) -> Column:
        kind, start = span["kind"], span["match_start"]
        return F.struct(
            start.alias("start"),
            F.array_position(F.lit(list(secret_scan.SECRET_KINDS)), kind).alias(
                "kind_no"
            ),
            F.concat_ws(":", kind, start, span["end"]).alias("spelled"),
        )

    def serialize_spans(spans: Column) -> Column:
        formatted_spans = F.sort_array(F.transform(spans, to_sortable_span))["spelled"]
        return F.array_join(formatted_spans, ",")

    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_PATTERNS),
        F.sha2(
            serialize_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match evidence."""
    items = decontamination.split_items(read(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(read(spark, data_dir, "documents"), items)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training stream with rebalanced sources, one row per sampled document occurrence."""
    stream = mixing.mix_sources(read(spark, data_dir, "documents"))
    return stream.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "progress", "token_offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = wrappers.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, its predicted probability, and all confirmed families."""
    classifier = licences.train_classifier(licences.build_default_examples(spark))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    matching_notices = F.filter(
        confirmed, lambda notice: notice["family"] == F.col("licence")
    )
    return licences.scan_licences(
        read(spark, data_dir, "documents"), classifier
    ).select(
        "doc_id",
        "licence",
        F.round(F.array_max(matching_notices["probability"]), 4).alias("probability"),
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        F.size(confirmed).cast("bigint").alias("n_confirmed"),
        (F.size("notices") - F.size(confirmed)).cast("bigint").alias("n_unconfirmed"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    evaluated_docs = line_frequency.judge_documents(read(spark, data_dir, "documents"))
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_kept_words")
    return evaluated_docs.select(
        "doc_id", *line_frequency.STATISTIC_COLUMNS, *result_columns
    )
