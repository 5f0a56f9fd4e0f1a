"""Build an inverted index with size-bounded shards and corpus-wide statistics.

The index is partitioned by document rather than by term. Postings are never shuffled, and even the posting
list of a term that appears in every document is bounded by the shard size.

Each shard is stored as many small rows. An executor copies a row several times between Parquet and Python,
partly into off-heap buffers that it retains, so a single large row would use many times its size in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from skygap.llm.support.arrays import list_array, lengths_to_offsets, count_values
from skygap.llm.support.frames import text_or_empty
from skygap.llm.support.texts import WordSplitter, small_batches
from skygap.session import overridden

SHARD_DOCUMENTS = 2**15
# Every query runs against every shard, so shards are as large as a budget of about 200 MB per task allows.
_SHARD_POSTINGS = 4_000_000
_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, "
    "terms array<long>, frequencies array<long>, holders binary, counts binary"
)
ROWS_PER_SHARD = 64
# Each shard is one file with a single row group, which Spark never splits across tasks. Pages stay as small as rows.
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": ROWS_PER_SHARD,
    "parquet.block.size": 2**31 - 2**20,
    "parquet.page.size": 2**17,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# By default Spark buffers thousands of texts at once, in the reader and again on each side of the JVM-Python boundary.
SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}
SINGLE_ROW_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}

BagOfWords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchIndex:
    """An index persisted in a directory. It can be searched repeatedly with any BM25 parameters."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Read the shards, each stored as ``ROWS_PER_SHARD`` consecutive rows that ``assemble_shards`` concatenates.

        ``doc_ids`` and ``lengths`` list a shard's documents, shortest first. Postings are grouped in ``terms`` order,
        and ``frequencies`` gives the number per term. Each posting consists of an index into the document list
        (``holders``, 16 bits) and the term frequency in that document (``counts``, 32 bits).
        """
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def terms(self) -> DataFrame:
        """Read each ``term`` with its corpus-wide document frequency (``documents``)."""
        return self.spark.read.schema("term long, documents long").parquet(
            f"{self.folder}/terms"
        )


def build_bags_of_words(splitter: WordSplitter, texts: pa.Array) -> list[BagOfWords]:
    """Return the distinct terms of each text, as 64-bit hashes, with their counts."""
    words, offsets = splitter(texts)
    terms = words.hashes().view(np.int64)
    return [count_values(terms[start:end]) for start, end in pairwise(offsets.tolist())]


def build_index(
    docs: DataFrame, index_dir: str, max_docs_per_shard: int = SHARD_DOCUMENTS
) -> SearchIndex:
    """Index the full ``text`` of every row into a new directory. Terms are lowercase runs of letters, marks and digits.

    Every row is a document, including duplicates and rows with a null ``doc_id``. A document with null text or no
    terms counts towards the statistics with length 0 but never matches. Other columns are ignored. Empty input
    produces no shards.
    """
    if not 0 < max_docs_per_shard <= SHARD_DOCUMENTS:
        raise ValueError(f"a shard holds 1 to {SHARD_DOCUMENTS} documents")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        doc_ids = []
        bags = []
        num_postings = 0
        for batch in small_batches(batches):
            for doc_id, (terms, counts) in zip(
                batch["doc_id"].to_pylist(),
                build_bags_of_words(splitter, batch["text"]),
            ):
                doc_ids.append(doc_id)
                bags.append((terms, counts.astype(np.uint32)))
                num_postings += len(terms)
                if (
                    len(doc_ids) == max_docs_per_shard
                    or num_postings >= _SHARD_POSTINGS
                ):
                    yield from _build_shard(doc_ids, bags)
                    doc_ids, bags, num_postings = [], [], 0
        if doc_ids:
            yield from _build_shard(doc_ids, bags)

    rows = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    index = SearchIndex(docs.sparkSession, index_dir)
    with overridden(index.spark, SMALL_BATCH_SETTINGS):
        rows.mapInArrow(index_partition, _SHARD_SCHEMA).write.options(
            **_SHARD_WRITE_OPTIONS
        ).parquet(f"{index_dir}/shards")
    shard_terms = index.shards().select(inline(arrays_zip("terms", "frequencies")))
    doc_frequencies = shard_terms.groupBy(col("terms").alias("term")).agg(
        F.sum("frequencies").alias("documents")
    )
    with overridden(index.spark, SINGLE_ROW_BATCH_SETTINGS):
        doc_frequencies.write.parquet(f"{index_dir}/terms")
    return index


def assemble_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Reassemble the ``SearchIndex.shards`` rows read by a task, yielding one dict of columns per shard."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    while shard_rows := list(islice(rows, ROWS_PER_SHARD)):
        if len(shard_rows) < ROWS_PER_SHARD:
            raise ValueError("a shard is incomplete; build the index again")
        shard_data = {}
        for name in ("doc_ids", "lengths", "terms", "frequencies"):
            shard_data[name] = pa.concat_arrays(
                [shard_row[name].values for shard_row in shard_rows]
            )
        for name, dtype in (("holders", np.uint16), ("counts", np.uint32)):
            shard_data[name] = np.frombuffer(
                b"".join(shard_row[name].as_buffer() for shard_row in shard_rows), dtype
            )
        shard_rows.clear()
        pa.default_memory_pool().release_unused()
        yield shard_data


def _build_shard(
    doc_ids: list[int | None], bags: list[BagOfWords]
) -> Iterator[pa.RecordBatch]:
    lengths = np.array([counts.sum() for _, counts in bags], np.int64)
    # Documents of similar length have similar term weights, which keeps the block-max bounds tight.
    length_order = np.argsort(lengths, kind="stable")
    sorted_bags = [bags[row] for row in length_order]
    encoded_terms = pa.array(
        np.concatenate([terms for terms, _ in sorted_bags])
    ).dictionary_encode()
    # Arrow would otherwise retain its hash table's memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    posting_order = encoded_terms.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(posting_order)
    # Sorting packed (term ID, posting index) keys is equivalent to a stable argsort and several times faster.
    posting_order <<= 32
    posting_order |= np.arange(len(posting_order), dtype=np.uint32)
    posting_order.sort()
    posting_order &= 2**32 - 1
    doc_indices = np.repeat(
        np.arange(len(doc_ids), dtype=np.uint16),
        [len(terms) for terms, _ in sorted_bags],
    )
    list_columns = {
        "doc_ids": pa.array(doc_ids, pa.int64()).take(length_order),
        "lengths": lengths[length_order],
        "terms": encoded_terms.dictionary,
        "frequencies": frequencies,
    }
    binary_columns = {
        "holders": doc_indices,
        "counts": np.concatenate([counts for _, counts in sorted_bags]),
    }
    for row in range(ROWS_PER_SHARD):
        slices = {name: _part(values, row) for name, values in list_columns.items()}
        yield pa.record_batch(
            {
                name: list_array(values, lengths_to_offsets([len(values)]))
                for name, values in slices.items()
            }
            | {
                name: pa.array([values[_part(posting_order, row)].tobytes()])
                for name, values in binary_columns.items()
            }
        )


def _part(values: pa.Array | np.ndarray, row: int) -> pa.Array | np.ndarray:
    return values[
        len(values) * row // ROWS_PER_SHARD : len(values) * (row + 1) // ROWS_PER_SHARD
    ]
