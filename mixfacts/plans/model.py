"""The DAG of DataFrames that transforms the raw inputs into the two fact tables."""

from collections.abc import Iterable
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from mixfacts.columns import FEED_KEYS, PRESCRIBER_KEYS
from mixfacts.concurrency import concurrently, locked_cached_property
from mixfacts.operators import (
    activity,
    allocation,
    budgets,
    calibration,
    feeds,
    geography,
    sales,
    sheets,
)
from mixfacts.operators.frames import union_all, union_with_labels
from mixfacts.operators.joins import choose_salts, fits_broadcast
from mixfacts.operators.reconciliation import reconcile
from mixfacts.operators.units import classify_units
from mixfacts.rules import Rules
from mixfacts.sources.catalog import Inputs
from mixfacts.sources.schemas import MARKET_TABLES, PRESCRIBER_TABLES, SALES_TABLES
from mixfacts.sources.scratch import (
    materialize,
    new_scratch_path,
    stage_small_table,
    stage,
)


class DataModel:
    """The DataFrames of one run. Each is built on first access, from only the inputs it needs.

    DataFrames shared by several steps are materialized, so accessing one can trigger Spark jobs.
    Only aggregates are materialized, unless a job calls `stage_field_pairs`. Jobs write their
    results under ``output``, which defaults to a new directory inside ``spark.checkpoint.dir``.
    """

    def __init__(
        self, inputs: Inputs, rules: Rules | None = None, output: str | None = None
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.rules = rules or Rules()
        self._output = output

    @locked_cached_property
    def output(self) -> str:
        """The output directory for this run."""
        return self._output or new_scratch_path(self.spark)

    @locked_cached_property
    def lookup(self) -> DataFrame:
        """The lookup table from prescriber and product to regions."""
        return geography.build_region_lookup(self.inputs["hcp_map"])

    @locked_cached_property
    def links(self) -> DataFrame:
        """The bridge table from market and product to regions."""
        return geography.build_market_links(self.inputs["market_bridge"])

    @locked_cached_property
    def sales_census(self) -> DataFrame | None:
        """Hot prescriber keys in the sales feeds, or None if the lookup can be broadcast."""
        if fits_broadcast(self.lookup):
            return None
        sell_out = self.inputs["sell_out"]
        funnel = self.inputs["rx_funnel"]
        return calibration.sample_key_counts_with_volumes(sell_out, funnel, self.rules)

    @locked_cached_property
    def funnel_coverage(self) -> DataFrame:
        """The calibration factor and its two input volumes, reusing `sales_census` if cached."""
        if (key_counts := vars(self).get("sales_census")) is not None:
            return stage_small_table(calibration.compute_volume_ratio(key_counts))
        sell_out = self.inputs["sell_out"]
        funnel = self.inputs["rx_funnel"]
        return stage_small_table(
            calibration.measure_coverage(sell_out, funnel, self.rules)
        )

    @locked_cached_property
    def factor(self) -> float:
        """The calibration factor. Raises if it is zero or undefined."""
        return calibration.require_valid_factor(self.funnel_coverage)

    @locked_cached_property
    def sales_sums(self) -> DataFrame:
        """Both sales feeds aggregated by region and calibrated, including unmatched sales."""
        tables = self.inputs.named(*SALES_TABLES)
        lines = union_with_labels(
            {table: self._with_dimensions(table) for table in tables}, "feed"
        )
        key_counts = self.sales_census
        dimensions = self.rules.dimensions
        sums, factor = concurrently(
            self.spark,
            lambda: materialize(
                sales.sum_sales_with_unmatched(
                    lines, self.lookup, key_counts, dimensions
                )
            ),
            lambda: self.factor,
        )
        return calibration.rescale(sums, factor, where=col("feed") == "rx_funnel")

    @locked_cached_property
    def sales_facts(self) -> DataFrame:
        """The sales fact table to publish."""
        return sales.finalize_sales(
            sales.drop_unmatched_sales(self.sales_sums), self.rules
        )

    def raw_feeds(self, tables: Iterable[str], *columns: str) -> DataFrame:
        """Union the given columns of several inputs, labelled with their table and feed."""
        labelled = (
            feeds.with_feed_labels(df, t)
            for t, df in self.inputs.named(*tables).items()
        )
        return union_all(df.select(*FEED_KEYS, *columns) for df in labelled)

    def execution_feeds(
        self, *tables: str, salts: DataFrame | None = None
    ) -> DataFrame:
        """Union the execution rows of the given activity tables, labelled with their feed."""
        dimensions = self.rules.dimensions
        loaded = (
            (t, self.inputs.with_extras(t, dimensions))
            for t in self.inputs.named(*tables)
        )
        return union_all(
            feeds.get_execution_rows(df, table, self.rules, salts)
            for table, df in loaded
        )

    @locked_cached_property
    def field_pairs(self) -> DataFrame:
        """The consolidated field records left-joined to their regions (null if unmatched).

        If the lookup is too large to broadcast, deduplication and the join share one shuffle.
        """
        salts = None
        if not fits_broadcast(self.lookup):
            salts = choose_salts(self.inputs["field_activity"], PRESCRIBER_KEYS)
        records = self.execution_feeds("field_activity", salts=salts)
        return geography.attach_regions(records, self.lookup, salts)

    def stage_field_pairs(self) -> DataFrame:
        """Materialize `field_pairs` for reuse by the caller and later regional aggregations."""
        self.field_pairs = stage(self.field_pairs)
        return self.field_pairs

    def sum_activity(self, *tables: str) -> DataFrame:
        """Aggregate the given activity tables by region, mapping each via prescriber or market."""
        sums, dimensions = [], self.rules.dimensions
        if "field_activity" in tables:
            sums.append(
                activity.sum_prescriber_activity(
                    self.field_pairs, lookup=None, by=dimensions
                )
            )
        if "hcp_activity" in tables:
            df = self.execution_feeds("hcp_activity")
            sums.append(
                activity.sum_prescriber_activity(df, self.lookup, by=dimensions)
            )
        if market_tables := [table for table in tables if table in MARKET_TABLES]:
            df = self.execution_feeds(*market_tables)
            sums.append(activity.sum_market_activity(df, self.links, dimensions))
        return union_all(sums)

    @locked_cached_property
    def activity_sums(self) -> DataFrame:
        """Regional sums of all prescriber-level and market-level activity feeds."""
        return materialize(self.sum_activity(*PRESCRIBER_TABLES, *MARKET_TABLES))

    @locked_cached_property
    def unit_rules(self) -> DataFrame:
        """The unit adjustment rule for each feed in `activity_sums`."""
        return stage_small_table(
            classify_units(activity.get_feed_units(self.activity_sums), self.rules)
        )

    @property
    def is_calibrated_activity(self) -> Column:
        """Whether a labelled activity row belongs to the feed scaled by the calibration factor."""
        is_hcp_activity = col("table_name") == "hcp_activity"
        return is_hcp_activity & (col("feed") == self.rules.calibrated_feed)

    @locked_cached_property
    def regional_activity(self) -> DataFrame:
        """Activity by feed and region, with calibration and unit rules applied."""
        harmonized, factor = concurrently(
            self.spark,
            lambda: activity.harmonize(self.activity_sums, self.rules, self.unit_rules),
            lambda: self.factor,
        )
        return calibration.rescale(
            harmonized, factor, where=self.is_calibrated_activity
        )

    @locked_cached_property
    def stacked_activity(self) -> DataFrame:
        """Regional activity unioned with the competitor feed, which may lack extra dimensions."""
        raw_df = self.inputs.with_extras("competitor_tv")
        competitor_df = feeds.select_modelled_columns(
            raw_df, "competitor_tv", self.rules
        )
        return activity.union_activity(self.regional_activity, competitor_df)

    @locked_cached_property
    def execution_facts(self) -> DataFrame:
        """All marketing activity by region, ready for spend allocation."""
        facts = activity.to_touchpoint_facts(self.stacked_activity, self.rules)
        return activity.round_prescriptions(facts, self.rules)

    @locked_cached_property
    def execution_totals(self) -> DataFrame:
        """Execution by period, product and touchpoint, used as the denominator of unit costs."""
        return stage_small_table(allocation.execution_totals(self.execution_facts))

    @locked_cached_property
    def planned_budget(self) -> DataFrame:
        """The valid rows of the semester budget sheet."""
        return sheets.parse_budget(self.inputs["budget_semester"], "semester")

    @locked_cached_property
    def semester_budget(self) -> DataFrame:
        """The planned semester budget, refreshed with billed digital spend."""
        digital = self.inputs["digital_media"]
        return stage_small_table(
            budgets.refresh_budget(self.planned_budget, digital, self.rules)
        )

    @locked_cached_property
    def annual_budget(self) -> DataFrame:
        """The valid rows of the annual sheet, with billed digital spend in any refreshed years."""
        planned = sheets.parse_budget(self.inputs["budget_year"], "year")
        if not (years := self.rules.refreshed_years):
            return planned
        digital = self.inputs["digital_media"]
        refreshed = budgets.close_periods(planned, digital, self.rules, "year", years)
        return stage_small_table(refreshed.select(*planned.columns))

    @locked_cached_property
    def yearly_budget(self) -> DataFrame:
        """Both budgets summed by year, used as control totals for the allocation."""
        return budgets.sum_budget_by_year(self.semester_budget, self.annual_budget)

    @locked_cached_property
    def semester_rates(self) -> DataFrame:
        """Unit costs derived from the semester budgets."""
        totals, budget = concurrently(
            self.spark, lambda: self.execution_totals, lambda: self.semester_budget
        )
        return allocation.semester_rates(totals, budget, self.rules)

    @locked_cached_property
    def annual_rates(self) -> DataFrame:
        """Unit costs derived from the annual budgets."""
        totals, budget = concurrently(
            self.spark, lambda: self.execution_totals, lambda: self.annual_budget
        )
        return allocation.annual_rates(totals, budget)

    @locked_cached_property
    def rates(self) -> DataFrame:
        """The union of semester and annual unit costs."""
        rates = concurrently(
            self.spark, lambda: self.semester_rates, lambda: self.annual_rates
        )
        return union_all(rates)

    def price(self, rates: DataFrame) -> DataFrame:
        """Compute spend rows by applying the given rates to the execution facts."""
        return allocation.price(self.execution_facts, rates, self.rules)

    @locked_cached_property
    def spend(self) -> DataFrame:
        """Spend allocated from the semester and annual budgets."""
        return self.price(self.rates)

    @locked_cached_property
    def reconciliation(self) -> DataFrame:
        """The reconciliation of allocated spend against the budget."""
        spend, budget = concurrently(
            self.spark, lambda: self.spend, lambda: self.yearly_budget
        )
        return stage_small_table(reconcile(budget, spend, self.rules))

    @locked_cached_property
    def touchpoint_facts(self) -> DataFrame:
        """The marketing fact table to publish: execution plus allocated spend."""
        return union_all([self.spend, self.execution_facts])

    def _with_dimensions(self, table: str) -> DataFrame:
        df = self.inputs.with_extras(table, self.rules.dimensions)
        return feeds.select_modelled_columns(df, table, self.rules)


Source = DataModel | str | PathLike


def open_model(spark: SparkSession, source: Source) -> DataModel:
    """Resolve a job's source to a `DataModel`.

    A path is read as a directory of Parquet inputs with the default rules. Pass a `DataModel` to
    configure locations and rules, or to share its intermediate tables across jobs.
    """
    if isinstance(source, DataModel):
        return source
    return DataModel(Inputs.from_folder(spark, fspath(source)))
