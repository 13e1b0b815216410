"""Propensity model for each active prescriber's probability of a new patient start next quarter.

A logistic regression is trained on features from one quarter before the scoring date and outcomes
from the quarter that followed, so neither training features nor labels leak data past that date.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    inline,
    lit,
    log1p,
    rint,
    struct,
    try_divide,
    when,
)

from mixfacts.columns import DATE, PRESCRIBER, PRESCRIBER_KEYS
from mixfacts.functions.numbers import is_positive
from mixfacts.operators.frames import all_not_null, rename_for_report, union_all
from mixfacts.operators.sales import is_new_channel
from mixfacts.rules import Rules
from mixfacts.sources.scratch import materialize, stage

# Each feature counts one event type between two month offsets from the snapshot date.
FEATURES = {
    "sales_last_quarter": ("is_sale", -3, 0),
    "sales_last_year": ("is_sale", -12, 0),
    "sales_year_before": ("is_sale", -24, -12),
    "starts_last_year": ("is_start", -12, 0),
    "contacts_last_quarter": ("is_contact", -3, 0),
    "contacts_last_year": ("is_contact", -12, 0),
}
_INTERCEPT = "intercept"

# The total penalty is independent of the number of examples. Last year's sales are scaled up so
# that they are barely regularized: with few prescribers the model falls back on that one reliable
# predictor instead of overfitting the other features.
_PENALTY = 75.0
_SCALES = {**dict.fromkeys(FEATURES, 1.0), "sales_last_year": 10.0}


def build_feature_snapshots(
    sales: DataFrame, field_activity: DataFrame, rules: Rules, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Build a training snapshot a quarter before ``as_of`` and a scoring snapshot at ``as_of``.

    Each holds the features and ``wrote_new`` label for prescribers with an event in the preceding
    year. Both are computed in a single pass.
    """
    is_start = is_new_channel(rules) & is_positive("volume")
    events = union_all(
        [
            sales.withColumns({"is_sale": lit(True), "is_start": is_start}),
            field_activity.withColumn("is_contact", lit(True)),
        ]
    )

    def in_month_range(start: int, end: int) -> Column:
        day = f"DATE '{as_of.isoformat()}'"
        return expr(
            f"{DATE} >= add_months({day}, {start}) AND {DATE} < add_months({day}, {end})"
        )

    def build_snapshot(offset: int) -> Column:
        counts = (
            count_if(
                col(event_flag) & in_month_range(start + offset, end + offset)
            ).alias(name)
            for name, (event_flag, start, end) in FEATURES.items()
        )
        patient_starts = count_if(col("is_start") & in_month_range(offset, offset + 3))
        return struct(*counts, (patient_starts > 0).alias("wrote_new"))

    min_offset = min(start for _, start, _ in FEATURES.values()) - 3
    snapshots = stage(
        rename_for_report(
            events.filter(
                all_not_null(*PRESCRIBER_KEYS) & in_month_range(min_offset, 3)
            )
            .groupBy(*PRESCRIBER_KEYS)
            .agg(
                build_snapshot(-3).alias("training"), build_snapshot(0).alias("scoring")
            )
        )
    )

    def select_active(name: str) -> DataFrame:
        snapshot = snapshots.select(PRESCRIBER, "product", f"{name}.*")
        return snapshot.filter("sales_last_year + contacts_last_year > 0")

    return select_active("training"), select_active("scoring")


def fit_weights(training: DataFrame) -> DataFrame:
    """Fit one ``weight`` per ``term``, or only an intercept if either class is missing."""
    # Group identical rows into one weighted example, since every iteration rescans the data.
    label = col("wrote_new").cast("double").alias("label")
    log_features = (
        (scale * log1p(name)).alias(name) for name, scale in _SCALES.items()
    )
    examples = materialize(training.groupBy(label, *log_features).count())
    n_total, n_positive = (
        examples.selectExpr("sum(count)", "sum(count * label)").na.fill(0).first()
    )
    weights = {_INTERCEPT: math.log((n_positive + 1) / (n_total - n_positive + 1))}
    if 0 < n_positive < n_total:
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PENALTY / n_total,
            standardization=False,
            tol=1e-8,
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        fitted = regression.fit(assembler.transform(examples))
        unscaled = fitted.coefficients.toArray() * list(_SCALES.values())
        weights = {_INTERCEPT: fitted.intercept, **dict(zip(FEATURES, unscaled))}
    terms = (struct(lit(term), lit(float(weight))) for term, weight in weights.items())
    one_row = training.sparkSession.range(1, numPartitions=1)
    return one_row.select(inline(array(*terms)).alias("term", "weight"))


def score(snapshot: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted probability as ``score``, using the weights from `fit_weights`."""
    weights = dict(model.collect())
    logit = sum(
        (weights.get(name, 0.0) * log1p(name) for name in FEATURES),
        lit(weights[_INTERCEPT]),
    )
    return snapshot.withColumn("score", rint(1e6 / (1 + exp(-logit))) / 1e6)


def evaluate_model(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score (mean squared error) for the model and a baseline.

    The baseline ranks by last year's sales row count and predicts the overall positive rate. Only
    distinct scores are sorted, and rounding to six decimals bounds their cardinality.
    """
    label = col("wrote_new")
    rankings = scored.select(
        label, col("score").alias("model"), col("sales_last_year").alias("baseline")
    )
    histogram = (
        rankings.unpivot("wrote_new", ["model", "baseline"], "ranking", "level")
        .groupBy("ranking", "level")
        .agg(count_if(label).cast("double").alias("yes"), count_if(~label).alias("no"))
    )
    n_pos = col("yes")
    n_neg = col("no")
    prediction = col("level")
    n_neg_below = (
        F.sum(n_neg).over(Window.partitionBy("ranking").orderBy(prediction)) - n_neg / 2
    )
    n_total = F.sum(n_pos + n_neg)
    brier_score = when(
        col("ranking") == "model",
        F.sum(n_pos * (1 - prediction) ** 2 + n_neg * prediction**2) / n_total,
    ).otherwise(F.sum(n_pos) * F.sum(n_neg) / n_total**2)
    auc = try_divide(F.sum(n_pos * col("outranked")), F.sum(n_pos) * F.sum(n_neg))
    return (
        histogram.withColumn("outranked", n_neg_below)
        .groupBy("ranking")
        .agg(auc.alias("area_under_roc"), brier_score.alias("squared_error"))
    )
