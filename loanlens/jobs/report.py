"""Exploratory report on the loan portfolio, with the data for each chart stored as a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from loanlens.functions.credit import outcome_label
from loanlens.operators import distributions, profiling, quantiles
from loanlens.portfolio import rates
from loanlens.portfolio.facts import (
    FACT_COLUMNS,
    FACT_TABLES,
    filter_labelled,
    build_loan_facts,
)
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Snapshot, Store

PREFIX = "report_"

_AMOUNT = "principal_amount"
_KEY = "delinquency_id"
_OUTCOME = ["default_flag"]


def write_report(store: Store) -> None:
    """Overwrite the store's ``report_*`` tables from a single snapshot of its facts."""
    with store.transaction() as transaction:
        facts = build_loan_facts(**transaction.before.pick(*FACT_TABLES))
        for name, section in build_report_sections(facts).items():
            transaction.replace(PREFIX + name, section)


def build_report_sections(facts: DataFrame) -> dict[str, DataFrame]:
    """Build the report's tables, keyed by name.

    The facts and their amounts' value counts are materialized once; most sections read only counts.
    """
    facts = materialize(facts)
    counts = materialize(quantiles.value_counts(facts, _AMOUNT, _OUTCOME))
    by_outcome = filter_labelled(counts)
    overall = quantiles.value_counts(counts, "value", weight="n")
    amounts = counts.withColumnRenamed("value", _AMOUNT)
    quartiles = quantiles.quantiles(by_outcome, _OUTCOME, quantiles.QUARTILES)
    extremes = profiling.get_min_max_rows(facts, _AMOUNT, _KEY)
    return {
        "profile": profiling.profile_columns(facts.select(*FACT_COLUMNS)),
        "preview": profiling.preview(facts, _KEY),
        "rate_by_job": rates.sort_by_rate(rates.default_rate_by(facts, "job")),
        "rate_by_band": rates.default_rate_by_band(
            amounts, weight="n", allow_ties=True
        ),
        "principal_by_outcome": rates.principal_by_outcome(amounts, weight="n"),
        "histogram": distributions.histogram(counts),
        "histogram_curve": distributions.histogram_kde(counts),
        "densities": distributions.kde_by_group(by_outcome, _OUTCOME),
        "boxes": quantiles.box_stats(by_outcome, _OUTCOME),
        "boxes_hazen": quantiles.box_stats_hazen(by_outcome, _OUTCOME),
        "outliers": quantiles.find_box_outliers(facts, _AMOUNT, _OUTCOME, quartiles),
        "extremes": extremes.join(overall.toDF(_AMOUNT, "n_alike"), _AMOUNT),
    }


def report_summary(stored: Snapshot) -> DataFrame:
    """Return the stored report's key metrics: ``section``, ``label``, ``n_facts`` and ``value``."""
    outcome = outcome_label(col("default_flag"))

    def summarize_section(
        section: str,
        table: str,
        label: Column | str,
        count_column: str,
        value_column: str,
    ) -> DataFrame:
        metric = col(value_column).cast("double")
        return stored[PREFIX + table].select(lit(section), label, count_column, metric)

    sections = [
        summarize_section("non_null", "profile", "column_name", "n_rows", "n_non_null"),
        summarize_section(
            "rate_by_job", "rate_by_job", "job", "n_facts", "default_rate"
        ),
        summarize_section(
            "rate_by_band", "rate_by_band", "band_label", "n_facts", "default_rate"
        ),
        summarize_section(
            "principal_by_outcome",
            "principal_by_outcome",
            outcome,
            "n_facts",
            "total_principal",
        ),
        summarize_section("median_by_outcome", "boxes", outcome, "n", "median"),
        summarize_section("extreme", "extremes", "extreme", "n_alike", _AMOUNT),
    ]
    return reduce(DataFrame.union, sections).toDF(
        "section", "label", "n_facts", "value"
    )
