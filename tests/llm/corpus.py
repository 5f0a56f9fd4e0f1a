"""Build small synthetic text corpora for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

DOCS_SCHEMA = "doc_id long, text string"
# Names that operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "count",
    "node",
    "_salt",
    "_page",
    "size",
    "draw",
    "winner",
    "odd.`name",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions."""
    return frame(spark, DOCS_SCHEMA, rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def words(rng: Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words of 2 to 9 letters."""
    return [make_word(rng.randrange(vocab_size)) for _ in range(num_words)]


def make_word(seed: int) -> str:
    rng = Random(seed)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, num_words, vocab_size))


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
