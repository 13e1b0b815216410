"""Column names and grains shared by the input and output tables."""

PRESCRIBER = "hcp_id"
PRODUCT = "internal_product_code"
TOUCHPOINT = "internal_touchpoint_code"
CHANNEL = "channel_code"
DATE = "period_start"
RESPONSE_GEO = "internal_response_geo_code"
CAMPAIGN = "campaign_code"
LOADED_AT = "loaded_at"

# The geo code is a media market in the market feeds and both maps, and a region in every output.
GEO = "internal_geo_code"
MAP_REGION = "sub_national_code"
CROSS_AUDIENCE = "nb_hcp_per_dma_key_cross_sub_national_code"
REGION_AUDIENCE = "nb_hcp_per_sub_national_code"

PRESCRIBER_KEYS = (PRESCRIBER, PRODUCT)
MARKET_KEYS = ("market", PRODUCT)

# A table can hold several feeds, and a feed's name is only unique within its table.
FEED_KEYS = ("table_name", "feed")

ACTIVITY_DETAIL = (PRODUCT, TOUCHPOINT, DATE, "metric", "unit")
ACTIVITY_KEYS = (GEO, *ACTIVITY_DETAIL)
TOUCHPOINT_FACT = (*ACTIVITY_KEYS, RESPONSE_GEO, CAMPAIGN, "value")

# Deduplication key: field-force rows that match on these columns are duplicates.
FIELD_RECORD = (PRESCRIBER, *ACTIVITY_DETAIL, "value")

SALES_DETAIL = (
    PRODUCT,
    CHANNEL,
    DATE,
    "frequency",
    RESPONSE_GEO,
    "currency",
    "sale_type",
)
SALES_KEYS = (GEO, *SALES_DETAIL)
SALES_MEASURES = ("value", "volume")

SEMESTER_KEYS = ("semester", PRODUCT, TOUCHPOINT)
YEAR_KEYS = ("year", TOUCHPOINT, PRODUCT)

# Reports use shorter names than the fact tables.
REPORT_NAMES = {GEO: "region", PRODUCT: "product", TOUCHPOINT: "touchpoint"}

# Column names reserved by the data model; extra dimensions cannot use them.
RESERVED_COLUMNS = frozenset(
    (*FEED_KEYS, *TOUCHPOINT_FACT, *SALES_KEYS, *SALES_MEASURES, PRESCRIBER, LOADED_AT)
    + ("market", "links", "weight", "weighted_value", "by_market", "pairs", "rule")
    + ("semester", "year", "week", "cost_per_exec")
)
