"""Small corpora for tests. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "12345 !!!",
    "it's  they'll   I'M",
    "a\x00b",
    "Ünï Çödé İß",
    "日本語のテキスト、空白なし",
    "😀😀 👩\u200d👧",
    "<|endoftext|>",
    "wide\xa0 \u2003 \u3000\nspace \x85 \x1c end  ",
)

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "text_hash",
    "count",
    "score",
    "words",
    "spans",
    "hits",
    "ids",
    "row",
    "first",
    "key",
    "shard",
    "host",
    "segment",
    "speaker",
    "vector",
    "component_id",
    "n_items",
    "a.b",
    "c`d",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, with all conflicting columns added."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    schema = pa.schema(column_types | dict.fromkeys(extra_columns, pa.string()))
    records = [dict(zip(column_types, row)) | extra_columns for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def stored(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def generate_words(rng: Random, num_words: int) -> list[str]:
    syllables = (
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sta",
        "vö",
        "the",
        "qui",
        "ban",
        "do",
        "fe",
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return edge-case texts, a duplicate row, an ID with two texts, and rows with null IDs."""
    text_a, text_b = (" ".join(generate_words(Random(seed), 30)) for seed in (101, 102))
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, first_id))
    return [
        *rows,
        (-5, text_a),
        (-5, text_a),
        (-5, text_b),
        (None, text_a),
        (None, None),
        (2**40, text_b),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of hashable tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))
