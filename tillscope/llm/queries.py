"""Queries that run each operator with production settings on a corpus's Parquet tables.

Each query is a function of ``(spark, data_dir)``. ``data_dir`` is never modified: output files go
to a new folder under ``spark.checkpoint.dir``. The ``*_SQL`` constants are unoptimized DuckDB
reference implementations of some queries, which the tests use to validate the results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tillscope.filesystem import Location
from tillscope.llm.chat import format_chats
from tillscope.llm.decontamination import contamination_report
from tillscope.llm.jaccard import near_duplicate_groups
from tillscope.llm.mixing import plan_mix
from tillscope.llm.neighbours import build_index, search_index
from tillscope.llm.quality import QualityModel, score_quality, train_quality_model
from tillscope.llm.repeats import remove_repeats
from tillscope.llm.tables import read_corpus_table
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.warc import (
    PAGE_ID_FIELD,
    quarantine_corrupt_segments,
    read_warc,
    write_warc,
)
from tillscope.scratch import new_scratch_folder

MIX_OPTIONS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 1
QUERY_STRIDE, N_NEIGHBOURS = 20, 20

# Placeholder, because the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_DATE = "1970-01-01T00:00:00Z"


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at Jaccard >= 0.8."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda first: concat_ws(' ', words[first], words[first + 1], words[first + 2],
                                words[first + 3], words[first + 4]))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
), components AS (
    SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN components USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each document is sampled when source weights cycle through 5, 2 and 1."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    return plan.drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings duplicated in the corpus."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the token files and a checksum of its stored token ids."""
    return build_token_file_index(read_corpus_table(spark, data_dir, "documents"))


def build_token_file_index(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return ``doc_id, start, n_tokens, ids_crc32``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    folder = folder or new_scratch_folder(spark, "tokens").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(documents, folder, tokenizer_path, END_ID)
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scores and ``keep`` flag from a model trained on the same corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        documents, train_corpus_quality_model(documents, data_dir)
    ).drop("row_key")


def train_corpus_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train on ``documents``, learning abusive terms from the ``labels`` table if it exists."""
    spark = documents.sparkSession
    has_labels = (Location(spark, data_dir) / "labels.parquet").exists()
    flags = read_corpus_table(spark, data_dir, "labels") if has_labels else None
    return train_quality_model(documents, flags=flags)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return search_index(build_index(embeddings), queries, N_NEIGHBOURS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares 10 of 13 consecutive words with a benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back, resolving revisits to their responses."""
    folder = new_scratch_folder(spark, "warc")
    archive_dir = (folder / "archives").path
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_DATE
    )
    payload_sizes_df = read_warc(spark, archive_dir).withColumn(
        "payload", length("payload").cast("long")
    )
    records = quarantine_corrupt_segments(payload_sizes_df, (folder / "gaps").path)

    fields = col("fields")
    page_id = fields[PAGE_ID_FIELD.lower()].cast("long")
    responses = records.where(fields["warc-type"] == "response").select(
        fields["warc-record-id"].alias("response_id"),
        page_id.alias("refers_to"),
        col("payload").alias("response_bytes"),
    )
    page_records = records.select(
        page_id.alias("page_id"),
        "payload",
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
    )
    return page_records.join(responses.distinct(), "response_id", "left").select(
        "page_id",
        col("response_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("refers_to")).alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           CAST('0b' || substr(bits, 5 * place + 1, 5) AS INT) + 1]), '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping snapshots of longer conversations."""
    chats = format_chats(read_corpus_table(spark, data_dir, "conversations"))
    return chats.withColumn("loss_spans", _joined(col("loss_spans"), "start", "end"))


def _joined(spans: Column, *fields: str) -> Column:
    """Serialize spans to a string, with colons between fields and commas between spans."""
    span_strings = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(span_strings, ",")
