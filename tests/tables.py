"""Helpers for building small input tables and injecting dirty data into existing ones."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixfacts import columns
from mixfacts.sources.schemas import FACT_TABLES, SCHEMAS

SATURDAY = date(2021, 7, 3)

_COLUMN_ALIASES = {
    "id": columns.PRESCRIBER,
    "product": columns.PRODUCT,
    "touchpoint": columns.TOUCHPOINT,
    "channel": columns.CHANNEL,
    "day": columns.DATE,
    "geo": columns.GEO,
    "region": columns.MAP_REGION,
    "in_both": columns.CROSS_AUDIENCE,
    "in_region": columns.REGION_AUDIENCE,
}
_DEFAULTS = {
    "id": "a",
    "product": "P3",
    "touchpoint": "samples",
    "channel": "nbrx_old",
    "day": SATURDAY,
    "geo": 1.0,
    "region": "R1",
    "in_both": 1,
    "in_region": 1,
    "feed": "calls",
    "metric": "execution",
    "unit": "packs",
    "value": 1.0,
    "volume": 1.0,
    "frequency": "weekly",
    columns.RESPONSE_GEO: "usa",
    "currency": "USD",
    "sale_type": "retail",
    columns.LOADED_AT: datetime(2021, 7, 12),
    "semester": "H22021",
    "year": "2020",
    "total_spend": "100",
    "source": "plan",
}
_DEFAULTS_BY_TABLE = {
    "hcp_activity": {"feed": "frm"},
    "tv_ratings": {"geo": "1", "touchpoint": "tv", "unit": "GRP"},
    "competitor_tv": {"geo": "R1", "touchpoint": "competitor_tv", "unit": "GRP"},
    "digital_media": {"touchpoint": "digital_video", "unit": "clicks"},
}

# Synthetic edge-case values that an unvalidated source could send.
_EDGE_CASE_VALUES = {
    pa.string(): [None, None, "", " ", 'é "x",\ny', "\U0001f48a", "\uffee", "z" * 1500],
    pa.float64(): [None, math.nan, 0.0, -0.0, -2.5],
    pa.int64(): [None, 0, -3],
    pa.date32(): [
        None,
        date(2021, 1, 1),
        date(2022, 7, 1),
        date(2016, 2, 29),
        date(2030, 1, 1),
    ],
}


def make_input_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow input table from partial rows, applying defaults and column aliases."""
    full_rows = (
        {**_DEFAULTS, **_DEFAULTS_BY_TABLE.get(table, {}), **row} for row in rows
    )
    records = [
        {_COLUMN_ALIASES.get(name, name): value for name, value in row.items()}
        for row in full_rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def make_input_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Build an input DataFrame from partial rows, applying defaults and column aliases."""
    return spark.createDataFrame(make_input_table(table, rows), SCHEMAS[table])


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_inputs(
    input_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]
) -> str:
    """Append rows to each table's landing directory as a new Parquet file."""
    for table in SCHEMAS:
        landing_dir = input_dir / f"{table}.parquet"
        if table in rows_by_table or not landing_dir.exists():
            landing_dir.mkdir(parents=True, exist_ok=True)
            name = f"delivery-{len(list(landing_dir.iterdir()))}.parquet"
            # Spark skips hidden files, so a running stream never reads a partially written file.
            pq.write_table(
                make_input_table(table, rows_by_table.get(table, [])),
                landing_dir / f".{name}",
            )
            (landing_dir / f".{name}").rename(landing_dir / name)
    return str(input_dir)


def write_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy the inputs, adding edge cases, duplicates and skew (1/3 of rows on one prescriber)."""
    rng = random.Random(7)
    hot_key = {columns.PRESCRIBER: "pooled", columns.PRODUCT: "AM"}
    for table in SCHEMAS:
        original = pq.read_table(source_dir / f"{table}.parquet")
        schema = to_arrow_schema(SCHEMAS[table])
        rows = original.to_pylist()
        for row in rows:
            if (
                table != "hcp_map"
                and columns.PRESCRIBER in row
                and rng.random() < 1 / 3
            ):
                row.update(hot_key)
            for column in schema:
                if (
                    column.name not in ("feed", columns.LOADED_AT)
                    and rng.random() < 0.02
                ):
                    row[column.name] = rng.choice(_EDGE_CASE_VALUES[column.type])
        if table == "hcp_map":
            rows += [
                {**hot_key, columns.MAP_REGION: r}
                for r in ("R01_high", "R02_low", None)
            ]
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), target_dir / f"{table}.parquet"
        )
    return str(target_dir)


def write_random_inputs(input_dir: Path) -> str:
    """Write inputs sampled from a few edge cases per column, so keys collide and budgets overlap.

    The units trigger field feed halving and digital feed weighting, which typical data never does.
    """
    rng = random.Random(3)
    semester_starts = [
        date(year, month, 1) for year in range(2020, 2024) for month in (1, 7)
    ]
    days = [
        start + timedelta(offset)
        for start in semester_starts
        for offset in (-85, -1, 0, 1, 5, 84, 90)
    ]
    regions = ["R1", "R2", "r1", "", None, "\U0001f48a", "\uffee"]
    amounts = [None, math.nan, 0.0, -0.0, *(quarters / 4 for quarters in range(-3, 25))]
    tactics = [
        "detailing",
        "tv",
        "lunch",
        "speaker",
        "digital_x",
        "prescriptions",
        None,
    ]
    choices = {
        "id": [None, "", "a", "A", "b", "c", "d", "e", "f"],
        "product": ["AM", "AM", "NP", "NP", "Resp", "P3", "am", "", None],
        "touchpoint": [*tactics, "detailing_pulm_sf", "detailing_excl_pulm_sf"],
        "channel": ["cbrx", "nbrx_old", "nbrx_old", "cbrx_nbrx", "NBRX", "trx", None],
        "day": [*days, None, None],
        columns.LOADED_AT: [datetime.combine(day, time.max) for day in days],
        "geo": [1.0, 2.0, 3.0, 0.0, -0.0, math.nan, None],
        "region": regions,
        "in_both": [1, 2, 3, 0, -1, None],
        "in_region": [4, 8, 8, 0, None],
        "feed": ["calls", "prescriptions", ""],
        "metric": ["execution"] * 6 + ["estimate", None],
        "unit": ["impressions", "clicks"],
        "value": amounts,
        "volume": amounts,
        "semester": ["H22022", "H22022", "H12021", " H22021", "H12020", "h1"],
        "year": ["2020", "2021 ", "2022", "20"],
        "total_spend": ["0", "-7.25", " 12 ", "100.5", "333", "981.13", "x", None],
    }
    choices_by_table = {
        "tv_ratings": {
            "geo": ["1", " 01.0 ", "-0", "", "NaN", None],
            "unit": ["GRP", "GRP", None],
        },
        "competitor_tv": {"geo": regions, "unit": ["GRP", "GRP", None]},
        "digital_media": {"unit": ["GRP", "spend"]},
    }

    def generate_rows(table: str) -> list[dict]:
        column_choices = {**choices, **choices_by_table.get(table, {})}.items()
        count = 900 if table in FACT_TABLES else 120
        rows = [
            {name: rng.choice(values) for name, values in column_choices}
            for _ in range(count)
        ]
        return rows + [
            {**row, "feed": "calls"} for row in rng.choices(rows, k=count // 3)
        ]

    return write_inputs(input_dir, {table: generate_rows(table) for table in SCHEMAS})
