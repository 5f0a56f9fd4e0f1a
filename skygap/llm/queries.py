"""Queries that run each text operator with its production parameters over a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2

from skygap.llm.bpe import Vocabulary, encode_and_decode
from skygap.llm.exact_dedup import find_exact_duplicates
from skygap.llm.extraction import (
    composed_pages,
    extract_main_text,
    self_annotated_pages,
    train_extractor,
)
from skygap.llm.jaccard import Similarity, find_near_copies
from skygap.llm.language import identify_languages, train_language_model
from skygap.llm.mixing import mix_sources
from skygap.llm.search import build_index, search
from skygap.llm.substring_dedup import remove_repeated_passages
from skygap.llm.toxicity import collect_examples, score_toxicity
from skygap.llm.warc import read_warc, write_warc
from skygap.storage.folders import new_work_path

VOCABULARY_FILE = "word_bpe_49k.json"

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM hashed
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def is_holdout() -> Column:
    """Return a predicate matching the third of the documents held out from training to measure model accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back, verify and return the records."""
    warc_dir = new_work_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, strict=True)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on the non-holdout documents."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout()))
    )
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"), temperature=2.0)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 90% Jaccard similarity over three-word shingles."""
    return find_near_copies(
        read_table(spark, sf_dir, "documents"), Similarity(words=3, percent=90)
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both outputs for comparison with other tokenizers."""
    tokenized = encode_and_decode(
        read_table(spark, sf_dir, "documents"), load_word_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    model = train_extractor(self_annotated_pages(pages).union(composed_pages(spark)))
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the corpus with the full text of each document whose ID is divisible by 20, and return the top 10 hits."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs, new_work_path(spark, "index")), queries, k=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity from 0 to 3 with a model trained on the subset that has binary labels."""
    docs = read_table(spark, sf_dir, "documents")
    examples = collect_examples(
        docs, read_table(spark, sf_dir, "labels")
    ).graded_by_intensity(levels=3)
    return score_toxicity(docs.select("doc_id", "text"), examples.fit()).drop("text")
