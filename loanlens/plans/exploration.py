"""Exploratory queries on the loan facts: profiling, default rates and amount distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.credit import BAND_LABELS
from loanlens.jobs import report
from loanlens.operators import distributions, profiling, quantiles
from loanlens.plans.common import (
    FACTS_SQL,
    read_counted_facts,
    read_facts,
    create_scratch_store,
)
from loanlens.portfolio import rates
from loanlens.portfolio.facts import FACT_COLUMNS, FACT_TABLES, filter_labelled
from loanlens.sources.export import read_table
from loanlens.sources.scratch import materialize

_AMOUNT = "principal_amount"
_OUTCOME = ["default_flag"]


def _count_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.value_counts(
        read_counted_facts(spark, data_dir), _AMOUNT, weight="n_facts"
    )


def _count_amounts_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = filter_labelled(read_counted_facts(spark, data_dir))
    return quantiles.value_counts(facts, _AMOUNT, _OUTCOME, weight="n_facts")


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: col(name).cast("double") for name in columns})


LOAN_FACTS_SQL = FACTS_SQL


def loan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delinquency observation to its loan and customer for analysis and training."""
    return read_facts(spark, data_dir)


FACTS_PROFILE_SQL = f"""
    SELECT unnest(['job', 'gender', 'birth_date', 'principal_amount', 'term_months',
                   'product_type', 'default_flag']) AS column_name,
           unnest(range(7))::INT AS position,
           unnest(['string', 'string', 'date', 'decimal(14,2)', 'int', 'string', 'boolean'])
               AS data_type,
           count(*) AS n_rows,
           unnest([count(job), count(gender), count(birth_date), count(principal_amount),
                   count(term_months), count(product_type), count(default_flag)]) AS n_non_null
    FROM ({FACTS_SQL})
"""


def facts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-null count of each fact column."""
    facts = read_counted_facts(spark, data_dir).select(*FACT_COLUMNS, "n_facts")
    return profiling.profile_columns(facts, weight="n_facts")


FACTS_PREVIEW_SQL = f"""
    SELECT (row_number() OVER (ORDER BY delinquency_id))::INT AS position, *
    FROM ({FACTS_SQL}) QUALIFY position <= 5
"""


def facts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five fact rows, ordered by ID so the result is deterministic."""
    return profiling.preview(read_facts(spark, data_dir), "delinquency_id")


EXTREME_LOANS_SQL = f"""
    WITH facts AS ({FACTS_SQL})
    (SELECT 'largest' AS extreme, * FROM facts
     ORDER BY principal_amount DESC, delinquency_id LIMIT 1)
    UNION ALL
    (SELECT 'smallest', * FROM facts ORDER BY principal_amount, delinquency_id LIMIT 1)
"""


def extreme_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with the largest and smallest principal amounts."""
    return profiling.get_min_max_rows(
        read_facts(spark, data_dir), _AMOUNT, "delinquency_id"
    )


DEFAULT_RATE_BY_JOB_SQL = f"""
    SELECT job, count(*) AS n_facts, count(default_flag) AS n_labelled,
           count(*) FILTER (default_flag) AS n_defaults, avg(default_flag::INT) AS default_rate,
           (row_number() OVER (ORDER BY default_rate DESC NULLS LAST, job))::INT AS position
    FROM ({FACTS_SQL}) WHERE job IS NOT NULL GROUP BY job
"""


def default_rate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank job categories by default rate."""
    facts = read_counted_facts(spark, data_dir)
    return rates.sort_by_rate(rates.default_rate_by(facts, "job", weight="n_facts"))


_QUARTILE_EDGES_SQL = """
    SELECT quantile_cont(principal_amount::DECIMAL(18,4), [0, 0.25, 0.5, 0.75, 1]) AS edge
    FROM facts
"""

AMOUNT_BANDS_SQL = f"""
    WITH facts AS ({FACTS_SQL})
    SELECT delinquency_id, principal_amount,
           (principal_amount > edge[2])::INT + (principal_amount > edge[3])::INT
               + (principal_amount > edge[4])::INT AS band,
           ['Bajo', 'Medio', 'Alto', 'Muy Alto'][band + 1] AS band_label
    FROM (SELECT *, ({_QUARTILE_EDGES_SQL}) AS edge FROM facts)
"""


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fact row to a loan amount quartile band. Fails on duplicate band edges."""
    facts = read_facts(spark, data_dir).select("delinquency_id", _AMOUNT)
    return quantiles.with_quantile_bands(
        facts, _AMOUNT, BAND_LABELS, _count_amounts(spark, data_dir)
    )


DEFAULT_RATE_BY_AMOUNT_BAND_SQL = f"""
    WITH facts AS ({FACTS_SQL}),
    bands AS (
        SELECT unnest(range(4))::INT AS band,
               unnest(['Bajo', 'Medio', 'Alto', 'Muy Alto']) AS band_label,
               unnest(edge[1:4]) AS low, unnest(edge[2:5]) AS high
        FROM ({_QUARTILE_EDGES_SQL}) WHERE edge IS NOT NULL
    )
    SELECT band, band_label, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge,
           count(delinquency_id) AS n_facts, count(*) FILTER (default_flag) AS n_defaults,
           avg(default_flag::INT) AS default_rate
    FROM bands LEFT JOIN facts ON principal_amount <= high AND (principal_amount > low OR band = 0)
    GROUP BY ALL
"""


def default_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per loan amount quartile band."""
    bands = rates.default_rate_by_band(
        read_counted_facts(spark, data_dir), weight="n_facts"
    )
    return _cast_to_double(bands, "lower_edge", "upper_edge")


def approx_default_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per loan amount band, using approximate quartiles as edges."""
    bands = rates.approx_default_rate_by_band(
        read_counted_facts(spark, data_dir), weight="n_facts"
    )
    upper_edge = col("upper_edge").cast("decimal(14,2)")
    return bands.select("band", "band_label", upper_edge, "n_facts", "default_rate")


PRINCIPAL_BY_OUTCOME_SQL = f"""
    SELECT default_flag, if(default_flag, 'Pérdida (Default)', 'Ganancia (Pagado)') AS outcome,
           count(*) AS n_facts, sum(principal_amount)::DECIMAL(24,2) AS total_principal
    FROM ({FACTS_SQL}) WHERE default_flag IS NOT NULL GROUP BY default_flag
"""


def principal_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the principal of defaulted and non-defaulted fact rows separately."""
    return rates.principal_by_outcome(
        read_counted_facts(spark, data_dir), weight="n_facts"
    )


SEGMENT_RISK_CUBE_SQL = """
    SELECT ['region,job,product_type', 'region,job', 'region,product_type', 'region',
            'job,product_type', 'job', 'product_type', 'all']
               [grouping(region, job, product_type) + 1] AS grouped_by,
           region, job, product_type, count(*) AS n_facts, count(DISTINCT loan_id) AS n_loans,
           avg(default_flag::INT) AS default_rate
    FROM delinquencies
    JOIN loans USING (loan_id) JOIN accounts USING (account_id) JOIN customers USING (customer_id)
    GROUP BY CUBE (region, job, product_type) HAVING count(*) > 0
"""


def segment_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by region, job and product, including all subtotals."""
    return rates.segment_risk_cube(
        read_counted_facts(spark, data_dir), weight="n_facts"
    )


AMOUNT_HISTOGRAM_SQL = f"""
    WITH cents AS (SELECT (principal_amount * 100)::BIGINT AS cent FROM ({FACTS_SQL})),
    bins AS (
        SELECT unnest(range(50))::INT AS bin,
               min(cent) - if(min(cent) = max(cent), 50, 0) AS lo,
               if(min(cent) = max(cent), 100, max(cent) - min(cent)) AS width
        FROM cents HAVING count(*) > 0
    )
    SELECT bin, (lo + bin * width / 50) / 100 AS lower_edge,
           (lo + (bin + 1) * width / 50) / 100 AS upper_edge, count(cent) AS n_facts
    FROM bins LEFT JOIN cents ON least((cent - lo) * 50 // width, 49) = bin
    GROUP BY ALL
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of loan amounts with 50 equal-width bins."""
    return distributions.histogram(_count_amounts(spark, data_dir)).withColumnRenamed(
        "n", "n_facts"
    )


def _densities_sql(amounts_sql: str, cut: int) -> str:
    return f"""
        WITH amounts AS ({amounts_sql}),
        grid AS (
            SELECT grp, unnest(range(200))::INT AS point, count(*) AS n,
                   min(a) AS lo, max(a) AS hi, stddev_samp(a) * pow(count(*), -0.2) AS h
            FROM amounts GROUP BY grp HAVING min(a) < max(a)
        ),
        points AS (
            SELECT *, lo - {cut} * h + point * (hi - lo + 2 * {cut} * h) / 199 AS x FROM grid
        ),
        curves AS (
            SELECT p.grp, point, x, h, n * (hi - lo) / 50 AS scale,
                   avg(exp(-pow((x - a) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean_kernel
            FROM points p JOIN amounts ON p.grp IS NOT DISTINCT FROM amounts.grp GROUP BY ALL
        )
        SELECT *, if(mean_kernel < 1e-300, 0, mean_kernel) AS density FROM curves
    """


AMOUNT_HISTOGRAM_CURVE_SQL = f"""
    SELECT point, x, density, density * scale AS scaled_count
    FROM ({_densities_sql(f"SELECT 0 AS grp, principal_amount::DOUBLE AS a FROM ({FACTS_SQL})", 0)})
"""


def amount_histogram_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) to overlay on the loan amount histogram."""
    return distributions.histogram_kde(_count_amounts(spark, data_dir))


_AMOUNTS_BY_OUTCOME_SQL = f"""
    SELECT default_flag AS grp, principal_amount::DOUBLE AS a
    FROM ({FACTS_SQL}) WHERE default_flag IS NOT NULL
"""

AMOUNT_DENSITY_BY_OUTCOME_SQL = f"""
    SELECT grp AS default_flag, point, x, h AS bandwidth, density
    FROM ({_densities_sql(_AMOUNTS_BY_OUTCOME_SQL, 3)})
"""


def amount_density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate loan amount KDEs for defaulted and non-defaulted fact rows."""
    return distributions.kde_by_group(
        _count_amounts_by_outcome(spark, data_dir), _OUTCOME
    )


def approx_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each product's loan amount KDE at a fixed cost, with error within 1% of peak."""
    counts = quantiles.value_counts(
        read_table(spark, data_dir, "loans"), _AMOUNT, ["product_type"]
    )
    return distributions.kde_by_group(counts, ["product_type"], approximate=True)


def _facts_with_fences_sql(position: str) -> str:
    return f"""
        WITH facts AS (SELECT * FROM ({FACTS_SQL}) WHERE default_flag IS NOT NULL),
        sorted AS (
            SELECT default_flag, count(*) AS n,
                   list((principal_amount * 100)::DOUBLE ORDER BY principal_amount) AS cents
            FROM facts GROUP BY default_flag
        ),
        quartiles AS (
            SELECT default_flag, [
                cents[floor(k)::INT] + (k - floor(k)) * (cents[ceil(k)::INT] - cents[floor(k)::INT])
                FOR k IN [least(greatest({position}, 1), n) FOR p IN [0.25::DOUBLE, 0.5, 0.75]]
            ] AS q
            FROM sorted
        )
        SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high,
               principal_amount * 100 BETWEEN low AND high AS inside
        FROM facts JOIN quartiles USING (default_flag)
    """


def _boxes_sql(position: str) -> str:
    return f"""
        SELECT default_flag, count(*) AS n_facts,
               q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
               min(principal_amount) FILTER (inside) AS whisker_low,
               max(principal_amount) FILTER (inside) AS whisker_high,
               count(*) FILTER (NOT inside) AS n_outliers
        FROM ({_facts_with_fences_sql(position)}) GROUP BY ALL
    """


AMOUNT_BOX_STATS_SQL = _boxes_sql("(n - 1) * p + 1")


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of loan amounts per outcome."""
    stats = quantiles.box_stats(_count_amounts_by_outcome(spark, data_dir), _OUTCOME)
    return _cast_to_double(stats, *quantiles.QUARTILES).withColumnRenamed(
        "n", "n_facts"
    )


AMOUNT_BOX_STATS_HAZEN_SQL = _boxes_sql("n * p + 0.5")


def amount_box_stats_hazen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``amount_box_stats`` with Hazen quartiles, as used by interactive box plots."""
    stats = quantiles.box_stats_hazen(
        _count_amounts_by_outcome(spark, data_dir), _OUTCOME
    )
    return _cast_to_double(stats, *quantiles.QUARTILES).withColumnRenamed(
        "n", "n_facts"
    )


AMOUNT_OUTLIERS_SQL = f"""
    SELECT delinquency_id, loan_id, default_flag, principal_amount,
           if(principal_amount * 100 < low, 'low', 'high') AS side,
           if(side = 'low', low, high) / 100 AS fence
    FROM ({_facts_with_fences_sql("(n - 1) * p + 1")}) WHERE NOT inside
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose amount is outside the 1.5 * IQR fences for their outcome."""
    facts = filter_labelled(read_facts(spark, data_dir)).select(
        "delinquency_id", "loan_id", "default_flag", _AMOUNT
    )
    counts = _count_amounts_by_outcome(spark, data_dir)
    quartiles = quantiles.quantiles(counts, _OUTCOME, quantiles.QUARTILES)
    return quantiles.find_box_outliers(facts, _AMOUNT, _OUTCOME, quartiles)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan amount box plot stats per product and outcome from approximate quartiles."""
    group_cols = ["product_type", "default_flag"]
    facts = filter_labelled(read_counted_facts(spark, data_dir)).select(
        *group_cols, _AMOUNT, "n_facts"
    )
    stats = quantiles.approx_box_stats(
        materialize(facts), _AMOUNT, group_cols, weight="n_facts"
    )
    return stats.withColumnRenamed("n", "n_facts")


PORTFOLIO_REPORT_SQL = f"""
    SELECT 'non_null' AS section, column_name AS label, n_rows AS n_facts,
           n_non_null::DOUBLE AS value
    FROM ({FACTS_PROFILE_SQL})
    UNION ALL SELECT 'rate_by_job', job, n_facts, default_rate FROM ({DEFAULT_RATE_BY_JOB_SQL})
    UNION ALL SELECT 'rate_by_band', band_label, n_facts, default_rate
    FROM ({DEFAULT_RATE_BY_AMOUNT_BAND_SQL})
    UNION ALL SELECT 'principal_by_outcome', outcome, n_facts, total_principal
    FROM ({PRINCIPAL_BY_OUTCOME_SQL})
    UNION ALL SELECT 'median_by_outcome',
                     if(default_flag, 'Pérdida (Default)', 'Ganancia (Pagado)'), n_facts, median
    FROM ({AMOUNT_BOX_STATS_SQL})
    UNION ALL SELECT 'extreme', extreme, count(*), principal_amount
    FROM ({EXTREME_LOANS_SQL}) JOIN ({FACTS_SQL}) USING (principal_amount) GROUP BY ALL
"""


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory report and read back its summary metrics."""
    store = create_scratch_store(spark, data_dir, *FACT_TABLES)
    report.write_report(store)
    return report.report_summary(store.snapshot())
