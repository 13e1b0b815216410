"""Declared schemas of the twelve input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    CROSS_AUDIENCE,
    DATE,
    GEO,
    LOADED_AT,
    MAP_REGION,
    PRESCRIBER,
    PRODUCT,
    REGION_AUDIENCE,
    SALES_DETAIL,
    SALES_MEASURES,
    TOUCHPOINT,
)

_TYPES = {
    DATE: DateType(),
    LOADED_AT: TimestampNTZType(),
    "value": DoubleType(),
    "volume": DoubleType(),
    CROSS_AUDIENCE: LongType(),
    REGION_AUDIENCE: LongType(),
}


def _build_schema(*names: str, geo: DataType = DoubleType()) -> StructType:
    types = {**_TYPES, GEO: geo}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_SALES_COLUMNS = (PRESCRIBER, *SALES_DETAIL, *SALES_MEASURES, LOADED_AT)
_ACTIVITY_COLUMNS = (*ACTIVITY_DETAIL, "value", LOADED_AT)

SCHEMAS = {
    "sell_out": _build_schema(*_SALES_COLUMNS),
    "rx_funnel": _build_schema(*_SALES_COLUMNS),
    "field_activity": _build_schema(PRESCRIBER, "feed", *_ACTIVITY_COLUMNS),
    "hcp_activity": _build_schema(PRESCRIBER, "feed", *_ACTIVITY_COLUMNS),
    "tv_ratings": _build_schema(GEO, *_ACTIVITY_COLUMNS, geo=StringType()),
    "digital_media": _build_schema(GEO, *_ACTIVITY_COLUMNS),
    "consumer_mail": _build_schema(GEO, *_ACTIVITY_COLUMNS),
    "competitor_tv": _build_schema(GEO, *_ACTIVITY_COLUMNS, geo=StringType()),
    "hcp_map": _build_schema(PRESCRIBER, PRODUCT, GEO, MAP_REGION),
    "market_bridge": _build_schema(
        GEO, PRODUCT, MAP_REGION, CROSS_AUDIENCE, REGION_AUDIENCE
    ),
    # Budgets are maintained manually, so they are read as strings and cast only after validation.
    "budget_semester": _build_schema(
        "semester", PRODUCT, TOUCHPOINT, "total_spend", "source"
    ),
    "budget_year": _build_schema("year", PRODUCT, TOUCHPOINT, "total_spend"),
}

SALES_TABLES = ("sell_out", "rx_funnel")
PRESCRIBER_TABLES = ("field_activity", "hcp_activity")
MARKET_TABLES = ("tv_ratings", "digital_media", "consumer_mail")
FACT_TABLES = (*SALES_TABLES, *PRESCRIBER_TABLES, *MARKET_TABLES, "competitor_tv")

# Keyed by the budget's grain, which is also the name of its period column.
BUDGET_TABLES = {"semester": "budget_semester", "year": "budget_year"}
