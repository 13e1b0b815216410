"""Data quality audits for feed completeness, latency, consistency and duplicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    first,
    inline,
    lit,
    lower,
    median,
    min_by,
    sort_array,
    struct,
    to_date,
    trim,
    trunc,
    when,
)

from mixfacts.columns import (
    ACTIVITY_DETAIL,
    DATE,
    FIELD_RECORD,
    LOADED_AT,
    MAP_REGION,
    PRESCRIBER,
    PRODUCT,
    SALES_DETAIL,
    TOUCHPOINT,
)
from mixfacts.functions.numbers import total
from mixfacts.functions.periods import semester_label, week_start
from mixfacts.operators.feeds import normalize_records, deduplicate_records
from mixfacts.operators.frames import (
    all_not_null,
    rename_for_report,
    union_all,
    union_with_labels,
)
from mixfacts.rules import Rules

_CODE_COLUMNS = sorted({*ACTIVITY_DETAIL, *SALES_DETAIL, MAP_REGION} - {DATE})


def find_outages(feeds: DataFrame, rules: Rules) -> DataFrame:
    """Return each gap of missing weeks between two delivered weeks, per feed and product.

    Only distinct weeks are sorted, so each window partition holds at most one row per week.
    """
    delivered_weeks = (
        feeds.filter(all_not_null(PRODUCT, DATE))
        .select("feed", PRODUCT, week_start(DATE, rules.week_anchor).alias("week"))
        .distinct()
    )
    previous_week = F.lag("week").over(
        Window.partitionBy("feed", PRODUCT).orderBy("week")
    )
    gaps = delivered_weeks.select(
        "feed",
        PRODUCT,
        date_add(previous_week, 7).alias("first_week"),
        date_sub("week", 7).alias("last_week"),
    )
    week_count = expr("datediff(last_week, first_week) div 7 + 1")
    return rename_for_report(gaps.withColumn("weeks", week_count).filter("weeks > 0"))


def compute_delivery_lags(feeds: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from event date to load date, per table and month.

    Lags are whole days, so the percentiles come from a histogram without sorting the input rows.
    """
    month = trunc(DATE, "month").alias("month")
    lag = datediff(to_date(LOADED_AT), DATE).alias("lag")
    histogram = (
        feeds.filter(all_not_null(DATE)).groupBy("table_name", month, lag).count()
    )
    month_window = Window.partitionBy("table_name", "month")
    cumulative_counts = histogram.withColumns(
        {
            "arrived": F.sum("count").over(month_window.orderBy("lag")),
            "row_count": F.sum("count").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("arrived") >= percent * col("row_count"), col("lag"))
        )

    return cumulative_counts.groupBy("table_name", "month", "row_count").agg(
        percentile(50).alias("median_lag"),
        percentile(99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def count_duplicates_by_feed_pair(field_activity: DataFrame) -> DataFrame:
    """Count the records duplicated across each pair of feeds, or within a single feed.

    Records are first counted per combination of source feeds. Only those few combinations are
    exploded into feed pairs, which avoids a self-join of the duplicate rows.
    """
    record_counts = (
        normalize_records(field_activity).groupBy(*FIELD_RECORD, "feed").count()
    )
    # Most records are unique. Filtering them out first keeps the expensive collect_list small.
    duplicates = record_counts.withColumn(
        "deliveries", F.sum("count").over(Window.partitionBy(*FIELD_RECORD))
    ).filter("deliveries > 1")
    source = struct("feed", (col("count") > 1).alias("repeats"))
    feed_combinations = (
        duplicates.groupBy(*FIELD_RECORD)
        .agg(sort_array(collect_list(source)).alias("sources"))
        .groupBy("sources")
        .count()
    )
    return (
        feed_combinations.select("*", inline("sources").alias("feed_a", "repeats"))
        .withColumn("feed_b", explode("sources.feed"))
        .filter("feed_a < feed_b OR (feed_a = feed_b AND repeats)")
        .groupBy("feed_a", "feed_b")
        .agg(F.sum("count").alias("records"))
    )


def find_code_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's codes that differ from the canonical spelling only in case or padding.

    Joins match codes exactly, so these rows fail to join to their maps and budgets. The canonical
    spelling is the most frequent one across all tables.
    """

    def count_codes(table: str, df: DataFrame) -> DataFrame:
        code_columns = [name for name in _CODE_COLUMNS if name in df.columns]
        combinations = df.groupBy(lit(table).alias("table_name"), *code_columns).count()
        return combinations.unpivot(
            ["table_name", "count"], code_columns, "column_name", "code"
        )

    code_counts = (
        union_all(count_codes(table, df) for table, df in tables.items())
        .filter(all_not_null("code"))
        .groupBy("table_name", "column_name", "code")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("plain", lower(trim("code")))
    )
    global_count = F.sum("row_count").over(Window.partitionBy("column_name", "code"))
    frequency_window = Window.partitionBy("column_name", "plain").orderBy(
        desc("everywhere"), "code"
    )
    return (
        code_counts.withColumn("everywhere", global_count)
        .withColumn("usual_code", first("code").over(frequency_window))
        .filter("code <> usual_code")
        .select("table_name", "column_name", "code", "usual_code", "row_count")
    )


def find_prescriber_id_variants(
    tables: Mapping[str, DataFrame], hcp_map: DataFrame
) -> DataFrame:
    """Return prescriber IDs that match the map only after trimming and lowercasing.

    The canonical spelling is the most frequent one in the map. Rows are aggregated by ID before
    the join.
    """
    normalized_id = lower(trim(PRESCRIBER)).alias("plain")
    mapped_ids = hcp_map.groupBy(PRESCRIBER).count().groupBy(normalized_id)
    mapped_ids = mapped_ids.agg(
        min_by(PRESCRIBER, struct(-col("count"), PRESCRIBER)).alias("usual_code"),
        collect_set(PRESCRIBER).alias("spellings"),
    )
    return (
        union_with_labels(
            {name: df.select(PRESCRIBER) for name, df in tables.items()}, "table_name"
        )
        .groupBy("table_name", PRESCRIBER, normalized_id)
        .agg(count("*").alias("row_count"))
        .join(mapped_ids, "plain")
        .filter(~array_contains("spellings", col(PRESCRIBER)))
        .withColumns({"column_name": lit(PRESCRIBER), "code": col(PRESCRIBER)})
        .select("table_name", "column_name", "code", "usual_code", "row_count")
    )


def find_semester_shifted_records(field_activity: DataFrame, rules: Rules) -> DataFrame:
    """Summarize field-force records whose week starts in the semester before their event date."""
    actual_semester = semester_label(DATE)
    booked_semester = semester_label(week_start(DATE, rules.week_anchor))
    keys = PRODUCT, TOUCHPOINT, "unit"
    shifted = field_activity.filter(
        all_not_null(*keys, DATE) & (actual_semester != booked_semester)
    )
    return rename_for_report(
        deduplicate_records(shifted)
        .groupBy(
            actual_semester.alias("actual_semester"),
            *keys,
            booked_semester.alias("booked_semester")
        )
        .agg(count("*").alias("records"), total("value").alias("value"))
    )


def find_outlier_weeks(weekly: DataFrame, threshold: float) -> DataFrame:
    """Return weeks whose volume is more than ``threshold`` MADs from the median of their series.

    All columns except ``week`` and ``volume`` identify a series. The median absolute deviation
    (MAD) is used because a duplicate load would inflate the mean and standard deviation enough
    to mask the outlier.
    """
    series_window = Window.partitionBy(
        *(c for c in weekly.columns if c not in ("week", "volume"))
    )
    abs_deviation = F.abs(col("volume") - col("median_volume"))
    mad = col("median_deviation")
    return (
        weekly.withColumn("median_volume", median("volume").over(series_window))
        .withColumn("median_deviation", median(abs_deviation).over(series_window))
        .filter((mad > 0) & (abs_deviation > threshold * mad))
    )
