"""Arrears analytics: aging, roll rates, default forecasts, vintage curves and episodes.

Observations with a null ``days_past_due`` are ignored. The rest are aggregated to one row per loan
and day or month before any window, so window partition size is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from loanlens.functions.columns import money_total, sum_or_zero
from loanlens.functions.credit import (
    ARREARS_STATES,
    arrears_state,
    in_arrears,
    in_default,
)
from loanlens.functions.dates import month_start, months_apart

_OPEN_STATES = ARREARS_STATES[:-1]


def portfolio_aging(
    loans: DataFrame, delinquencies: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate outstanding balances by product and latest known arrears state."""
    states = _get_latest_states(delinquencies.filter(col("as_of_date") <= as_of))
    aging = (
        loans.filter(col("outstanding_balance") > 0)
        .join(states, "loan_id", "left")
        .groupBy("product_type", coalesce("state", lit("unobserved")).alias("state"))
        .agg(
            count("*").alias("n_loans"),
            F.sum("outstanding_balance").alias("outstanding"),
        )
    )
    product_total = F.sum("outstanding").over(Window.partitionBy("product_type"))
    return aging.withColumn(
        "balance_share", col("outstanding").cast("double") / product_total
    )


def get_monthly_states(delinquencies: DataFrame) -> DataFrame:
    """Return ``to_state`` per loan and observed month, with the prior month's as ``from_state``."""
    states = _get_latest_states(
        delinquencies, month_start(col("as_of_date")).alias("month")
    )
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    is_consecutive = add_months(lag("month").over(loan_window), 1) == col("month")
    return states.select(
        "loan_id",
        "month",
        when(is_consecutive, lag("state").over(loan_window)).alias("from_state"),
        col("state").alias("to_state"),
    )


def roll_rates(delinquencies: DataFrame) -> DataFrame:
    """Compute monthly loan counts per state transition and their share of the source state."""
    transitions = (
        get_monthly_states(delinquencies)
        .filter(isnotnull("from_state"))
        .groupBy("month", "from_state", "to_state")
        .agg(count("*").alias("n_loans"))
    )
    from_state_total = F.sum("n_loans").over(Window.partitionBy("month", "from_state"))
    return transitions.withColumn("roll_rate", col("n_loans") / from_state_total)


def forecast_markov_defaults(
    delinquencies: DataFrame, as_of: date, months: int = 36
) -> DataFrame:
    """Forecast cumulative defaults by horizon and arrears state in the month of ``as_of``.

    Transitions from all months are pooled into one Markov chain. Default is an absorbing state,
    as is any state with no observed outgoing transitions.
    """
    is_current = (col("month") == as_of.replace(day=1)).alias("is_current")
    counts = (
        get_monthly_states(delinquencies)
        .groupBy("from_state", "to_state", is_current)
        .count()
    )

    def count_by_state(condition: Column) -> Column:
        filters = [condition & (col("to_state") == state) for state in ARREARS_STATES]
        return array(*[sum_or_zero(when(matches, col("count"))) for matches in filters])

    chain = counts.agg(
        array(*[count_by_state(col("from_state") == s) for s in _OPEN_STATES]).alias(
            "moves"
        ),
        F.slice(count_by_state(col("is_current")), 1, len(_OPEN_STATES)).alias("book"),
    )
    probs = _default_probabilities(col("moves"), col("horizon_months"))
    horizons = chain.withColumn(
        "horizon_months", explode(sequence(lit(1), lit(months)))
    )
    forecast = horizons.select(
        "*", posexplode(probs).alias("index", "default_probability")
    )
    return forecast.select(
        get(lit(list(_OPEN_STATES)), "index").alias("state"),
        "horizon_months",
        "default_probability",
        get("book", "index").alias("n_loans"),
        (get("book", "index") * col("default_probability")).alias("expected_defaults"),
    )


def get_first_default_dates(delinquencies: DataFrame) -> DataFrame:
    """Return the first date each defaulted loan was observed in default, as ``defaulted_on``."""
    defaulted = delinquencies.filter(in_default(col("days_past_due")))
    return defaulted.groupBy("loan_id").agg(F.min("as_of_date").alias("defaulted_on"))


def vintage_default_curves(
    loans: DataFrame, delinquencies: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative defaults by origination month and months on book, up to ``as_of``."""
    originated_on = col("origination_date")
    default_age = months_apart(originated_on, col("defaulted_on")).alias("default_age")
    by_age = (
        loans.filter(originated_on <= as_of)
        .join(get_first_default_dates(delinquencies), "loan_id", "left")
        .groupBy(month_start(originated_on).alias("cohort"), default_age)
        .agg(count("*").alias("n"), F.sum("principal_amount").alias("principal"))
    )
    month_offsets = sequence(lit(0), months_apart(col("cohort"), lit(as_of)))
    has_defaulted = col("default_age") <= col("months_on_book")
    curves = (
        by_age.withColumn("months_on_book", explode(month_offsets))
        .groupBy("cohort", "months_on_book")
        .agg(
            F.sum("n").alias("n_loans"),
            sum_or_zero(when(has_defaulted, col("n"))).alias("n_defaulted"),
            money_total("defaulted_principal", when(has_defaulted, col("principal"))),
        )
    )
    return curves.withColumn("default_rate", col("n_defaulted") / col("n_loans"))


def find_arrears_episodes(delinquencies: DataFrame) -> DataFrame:
    """Group each loan's consecutive observation dates in arrears into episodes with cure dates."""
    daily = (
        delinquencies.filter(isnotnull("days_past_due"))
        .groupBy("loan_id", "as_of_date")
        .agg(F.max("days_past_due").alias("days"))
    )
    loan_window = Window.partitionBy("loan_id").orderBy("as_of_date")
    is_in_arrears = in_arrears(col("days"))
    flagged = daily.withColumns(
        {
            "starts": is_in_arrears
            & ~lag(is_in_arrears, default=False).over(loan_window),
            "next_date": lead("as_of_date").over(loan_window),
        }
    )
    return (
        flagged.filter(is_in_arrears)
        .withColumn("episode", count_if("starts").over(loan_window).cast("int"))
        .groupBy("loan_id", "episode")
        .agg(
            F.min("as_of_date").alias("start_date"),
            F.max("as_of_date").alias("end_date"),
            count("*").alias("n_dates"),
            F.max("days").alias("worst_days"),
            max_by("next_date", "as_of_date").alias("cured_on"),
        )
    )


def _default_probabilities(transition_counts: Column, months: Column) -> Column:
    """Compute each open state's default probability within ``months`` from transition counts."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def extend_horizon(probs: Column, _: Column) -> Column:
        def update_probability(counts: Column, i: Column) -> Column:
            weighted = zip_with(counts, array_append(probs, 1.0), lambda n, p: n * p)
            return coalesce(
                try_divide(sum_array(weighted), sum_array(counts)), get(probs, i)
            )

        return transform(transition_counts, update_probability)

    initial_probs = lit([0.0] * len(_OPEN_STATES))
    return aggregate(sequence(lit(1), months), initial_probs, extend_horizon)


def _get_latest_states(delinquencies: DataFrame, *period_cols: Column) -> DataFrame:
    latest_dpd = max_by(
        "days_past_due", struct("as_of_date", "created_at", "delinquency_id")
    )
    observed = delinquencies.filter(isnotnull("days_past_due"))
    return observed.groupBy("loan_id", *period_cols).agg(
        arrears_state(latest_dpd).alias("state")
    )
