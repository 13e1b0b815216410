"""Weekly inputs for response models: a gap-filled panel and adstocked marketing activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from mixfacts.columns import CHANNEL, DATE, GEO, PRODUCT, TOUCHPOINT
from mixfacts.errors import ConfigurationError
from mixfacts.functions.codes import parent_or_self
from mixfacts.functions.periods import week_start, weeks_between
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all, sum_by
from mixfacts.rules import Rules

RESPONSE = "nbrx_volume"
DRIVERS = ("detailing", "tv_grp", "digital_impressions", "competitor_grp")


def build_weekly_panel(
    sales: DataFrame, execution: DataFrame | None, spend: DataFrame | None, rules: Rules
) -> DataFrame:
    """Aggregate sales and, if provided, marketing activity and spend for every panel week.

    Each region and product with sales facts gets a row for every week. Missing values are filled
    with 0, and facts outside that grid are dropped. The grid is unioned with the facts, so a single
    aggregation builds the panel.
    """
    channel = col(CHANNEL)
    touchpoint = col(TOUCHPOINT)
    value = col("value")
    volumes = {
        RESPONSE: when(channel == rules.response_channel, col("volume")),
        "trx_volume": when(channel == rules.total_channel, col("volume")),
    }
    is_impression = col("unit") == "impressions"
    drivers = {
        "detailing": when(
            parent_or_self(TOUCHPOINT, rules.subtactics) == "detailing", value
        ),
        "tv_grp": when(touchpoint.isin("tv", "tv_cable"), value),
        "digital_impressions": when(
            touchpoint.startswith("digital_") & is_impression, value
        ),
        "competitor_grp": when(touchpoint == "competitor_tv", value),
    }
    sources = [(sales, volumes), (execution, drivers), (spend, {"spend": value})]
    sources = [(df, measures) for df, measures in sources if df is not None]
    sources.append((_build_weekly_grid(sales, rules), {"grid": lit(1.0)}))

    combined = union_all(df.withColumns(measures) for df, measures in sources)
    keys = GEO, PRODUCT, week_start(DATE, rules.week_anchor).alias("week")
    panel = sum_by(
        combined, keys, *(name for _, measures in sources for name in measures)
    )
    return rename_for_report(panel.filter("grid > 0").drop("grid"))


def compute_adstock(execution: DataFrame, rules: Rules, retention: float) -> DataFrame:
    """Compute weekly ``execution`` and ``adstock`` over each marketing series' date range.

    Adstock is the week's execution plus ``retention`` times the previous week's adstock. The
    recurrence runs over active weeks only, and gaps are filled by decaying the last active week's
    value. Facts are aggregated first, so each collected series has at most one entry per week.
    """
    if not 0 <= retention <= 1:
        raise ConfigurationError("retention must be between 0 and 1")
    series_keys = GEO, PRODUCT, TOUCHPOINT, "unit"
    marketing = execution.filter(
        all_not_null(*series_keys, DATE) & (col(TOUCHPOINT) != rules.rounded_touchpoint)
    )
    week = week_start(DATE, rules.week_anchor).alias("week")

    def accumulate_adstock(acc: Column, current: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        decay = F.pow(lit(retention), datediff(current.week, previous.week) / 7)
        adstock = current.value + zeroifnull(previous.adstock * decay)
        return array_append(acc, current.withField("adstock", adstock))

    empty_array = array().cast(
        "array<struct<week: date, value: double, adstock: double>>"
    )
    active_weeks = (
        sum_by(marketing, [*series_keys, week], "value")
        .groupBy(*series_keys)
        .agg(sort_array(collect_list(struct("week", "value"))).alias("weeks"))
        .select(
            *series_keys, inline(aggregate("weeks", empty_array, accumulate_adstock))
        )
    )
    next_active_week = lead("week").over(
        Window.partitionBy(*series_keys).orderBy("week")
    )
    gap_weeks = zeroifnull(datediff(next_active_week, "week") / 7 - 1).cast("int")
    week_offset = col("idle")
    return rename_for_report(
        active_weeks.withColumn("idle", gap_weeks)
        .withColumn("idle", explode(sequence(lit(0), week_offset)))
        .select(
            *series_keys,
            date_add("week", 7 * week_offset).alias("week"),
            when(week_offset == 0, col("value")).otherwise(0.0).alias("execution"),
            (col("adstock") * F.pow(lit(retention), week_offset)).alias("adstock"),
        )
    )


def _build_weekly_grid(sales: DataFrame, rules: Rules) -> DataFrame:
    first_week = week_start(date_add(lit(rules.panel_start), 6), rules.week_anchor)
    weeks = explode(weeks_between(first_week, lit(rules.panel_end)))
    return sales.select(GEO, PRODUCT).distinct().withColumn(DATE, weeks)
