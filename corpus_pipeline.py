"""From raw documents to a shuffled, tokenised training mixture.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns,
whatever their names. No stage truncates text, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skygap.llm.bpe import encode_and_decode
from skygap.llm.exact_dedup import drop_exact_duplicates
from skygap.llm.jaccard import Similarity, drop_near_copies
from skygap.llm.language import filter_by_language, train_language_model
from skygap.llm.mixing import mix_sources
from skygap.llm.queries import read_table, load_word_vocabulary
from skygap.session import build_session
from skygap.storage.folders import Scratch, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not confidently match a corpus language, such as null, empty and letterless ones.

    The model is trained on rows with a ``lang`` label and applied to labelled and unlabelled rows alike. If no
    row is labelled, only texts without letters are dropped. Duplicate rows are all kept or all dropped.
    """
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace (null counts as empty), keeping the longest, then lowest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each cluster of near-duplicates.

    Texts are linked at 80% Jaccard similarity of their five-word shingles. Texts without words are all kept.
    """
    return drop_near_copies(docs, Similarity(words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null counts as its own source. Oversampled rows keep their original id.
    """
    return mix_sources(docs, temperature=2.0, annotate=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text (null counts as empty) with ``token_ids``, ``n_tokens`` and a hash of the decoded text."""
    encoded = encode_and_decode(docs, load_word_vocabulary())
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", deduplicate_exactly),
    ("ngram_jaccard_join", deduplicate_nearly),
    ("mix_sources", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline on a data folder and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised mixture")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
