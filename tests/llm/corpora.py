"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Twice the same.",
    "Twice the same.",
    "1234 5678 !?",
    "it's  THEY'LL   we've\n\n\nend \n ",
    "nul\x00byte \x1c sep  nbsp  em　 wide\u0085 next",
    "Ünïcödé straße İstanbul ΣΊΣΥΦΟΣ é 日本語のテキスト 👩‍👩‍👧 \U000f0000\U000f0001 ՘'s",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁mark",
    "aaaaaaa aaa ababababa ====== ......",
    "x" * 20_000,
    " " * 3_000 + "end",
    " ".join(f"word{i % 977} and" for i in range(30_000)),
]

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = """
    band bucket component_id content copies cut digest document fingerprint group_size hash keep_id
    kept label leads offset original payload place rate rest score shard size target tilt winner
    words odd.`name
""".split()

_TYPES = {"doc_id": pa.int64(), "page_id": pa.int64(), "quality": pa.int32()}


def table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a DataFrame of the columns (strings, except IDs and labels) plus the conflicting ones."""
    arrays = {
        name: pa.array(data, _TYPES.get(name, pa.string()))
        for name, data in columns.items()
    }
    placeholder = pa.array(["extra"] * len(next(iter(arrays.values()))), pa.string())
    return spark.createDataFrame(
        pa.table(arrays | dict.fromkeys(CONFLICTING_COLUMNS, placeholder))
    )


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from zero unless ``doc_id`` is given."""
    texts = list(texts)
    return table(spark, **{"doc_id": range(len(texts)), "text": texts, **columns})


def values(df: DataFrame, column) -> list:
    """Collect a column or expression as a list, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()
