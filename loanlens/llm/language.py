"""Bayesian language identification from a text and its source metadata.

The posterior of a language is the product of three factors:

- the likelihood of the text;
- a prior from the other texts on the same host. A host with few texts backs off to the rest of its
  domain, a domain to the rest of its top-level domain (TLD), and a TLD to its country's language
  and the whole corpus;
- the likelihood of the language declared in the markup. The reliability of each declared code is
  also estimated, so a template that always declares ``en`` carries little weight.

The last two are estimated by aggregating the text-only probabilities over all rows. The text
likelihood dominates for long texts, while the other factors decide short or ambiguous ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    create_map,
    element_at,
    exists,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from loanlens.errors import InputError
from loanlens.llm import pages
from loanlens.llm.language_model import UNDETERMINED, LanguageModel
from loanlens.llm.ragged import row_lists
from loanlens.llm.runtime import make_text_udf
from loanlens.operators.joins import lookup
from loanlens.sources.scratch import materialize

# Country-code TLDs whose sites are mostly in one language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Assumed accuracy of a declared language or country-code TLD before any text is observed.
_INITIAL_TRUST = 0.8


def page_evidence(
    web_pages: DataFrame, keys: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Build the ``identify_languages`` input from pages with ``url`` and ``html`` columns."""
    return web_pages.select(
        *keys,
        pages.visible_text("html").alias("text"),
        pages.declared_language("html").alias("declared"),
        pages.extract_host("url").alias("host"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Build the ``identify_languages`` input with ``source`` as host and no declared language."""
    null_str = lit(None).cast("string")
    return docs.select(
        "doc_id", "text", null_str.alias("declared"), col("source").alias("host")
    )


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.5,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return the ``keys``, ``lang``, posterior ``confidence`` and ``accepted`` flag of each row.

    ``evidence`` has ``text``, ``declared`` and ``host`` columns; nulls in the last two are treated
    as uninformative. Each level's prior adds ``smoothing`` pseudo-counts to the level below it.
    Text that is null, has no letters or matches no known language is labelled ``und`` and rejected.
    Predictions below ``min_confidence`` are also rejected. Ties go to the first language by code.
    Rows are not deduplicated.
    """
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)
    log_likelihood_udf = make_text_udf(
        evidence.sparkSession,
        lambda texts: row_lists(broadcast_model.value.log_likelihoods(texts)),
        "array<double>",
    )
    df = evidence.select(
        struct(*keys).alias("key"),
        col("host").cast("string"),
        pages.primary_language("declared").alias("declared"),
        log_likelihood_udf(col("text").cast("string")).alias("logs"),
    )
    df = materialize(_with_scaled_likelihoods(df))
    priors = _LanguagePriors(df, model.languages, smoothing)
    df = lookup(df, priors.by_host(), ["host"], "left")
    # Safe to broadcast: there are at most 18,252 two- or three-letter codes.
    df = lookup(df, broadcast(priors.by_declaration()), ["declared"], "left")

    leave_one_out_counts = _array_subtract_clamped("host_counts", "belief")
    prior = when(isnull("host"), priors.overall).otherwise(leave_one_out_counts)
    joint = _array_multiply(
        _array_multiply("belief", prior), coalesce("declared_odds", priors.neutral)
    )
    joint_df = df.select("key", joint.alias("joint"))
    argmax = coalesce(array_position("joint", array_max("joint")), lit(1)).cast("int")
    predictions = joint_df.select(
        "key",
        element_at(priors.languages, argmax).alias("lang"),
        coalesce(array_max("joint") / _array_sum("joint"), lit(0.0)).alias(
            "confidence"
        ),
    )
    is_accepted = (col("lang") != UNDETERMINED) & (col("confidence") >= min_confidence)
    return predictions.select(
        "key.*", "lang", "confidence", is_accepted.alias("accepted")
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents whose predicted language is accepted and is in ``wanted``, if given.

    All columns are preserved. Rows with the same id, including null, are all dropped if any of them
    is rejected. Raises ``InputError`` if ``wanted`` includes a language the model was not trained
    on, since all documents in that language would be dropped.
    """
    if unknown := sorted(set(wanted or ()) - set(model.languages)):
        raise InputError(f"the model has not learnt {', '.join(unknown)}")
    predictions = identify_languages(document_evidence(docs), model)
    should_keep = col("accepted") & col("lang").isin(*(wanted or model.languages))
    rejected_ids = materialize(predictions.filter(~should_keep).select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )


class _LanguagePriors:
    """Language priors estimated from groups of texts, as arrays with one entry per language."""

    def __init__(
        self, df: DataFrame, languages: Sequence[str], smoothing: float
    ) -> None:
        self._rows = df.filter(isnotnull("belief"))
        self._size = len(languages)
        self._smoothing = smoothing
        self.languages = lit(list(languages))
        self.neutral = lit([1.0] * self._size)
        counts = [
            1 + (count or 0) for count in self._rows.agg(self._sum("belief")).first()[0]
        ]
        self.overall = lit([count / sum(counts) for count in counts])

    def by_host(self) -> DataFrame:
        """Compute ``host_counts``: per-host language counts smoothed by domain and TLD priors."""
        with_host_df = self._rows.filter(isnotnull("host"))
        hosts = with_host_df.groupBy("host").agg(self._sum("belief").alias("in_host"))
        levels = {
            "domain": pages.extract_domain("host"),
            "suffix": pages.extract_tld("host"),
        }
        hosts = materialize(hosts.withColumns(levels))
        hierarchy_df = hosts
        for level in levels:
            sums = materialize(
                hosts.groupBy(level).agg(self._sum("in_host").alias(f"in_{level}"))
            )
            hierarchy_df = lookup(hierarchy_df, sums, [level])

        pairs = [(tld, code) for code, tlds in COUNTRY_SUFFIXES.items() for tld in tlds]
        tld_map = create_map(*[lit(value) for pair in pairs for value in pair])
        hierarchy_df = hierarchy_df.withColumn(
            "prior", self._trusting(tld_map[col("suffix")])
        )
        for level, child_level in (
            ("in_suffix", "in_domain"),
            ("in_domain", "in_host"),
        ):
            hierarchy_df = self._updated(
                hierarchy_df, _array_subtract_clamped(level, child_level)
            )
        return hierarchy_df.select(
            "host", self._smoothed("in_host").alias("host_counts")
        )

    def by_declaration(self) -> DataFrame:
        """Compute ``declared_odds``, which is proportional to P(declared | language)."""
        declared_df = self._rows.filter(isnotnull("declared"))
        sums = declared_df.groupBy("declared").agg(
            self._sum("belief").alias("in_declared")
        )
        prior_df = sums.withColumn("prior", self._trusting(col("declared")))
        odds = zip_with(
            "prior", self.overall, lambda posterior, marginal: posterior / marginal
        )
        posterior_df = self._updated(prior_df, col("in_declared"))
        return posterior_df.select("declared", odds.alias("declared_odds"))

    def _sum(self, col_name: str) -> Column:
        return array(*[F.sum(col(col_name)[i]) for i in range(self._size)])

    def _trusting(self, hint: Column) -> Column:
        hint_prior = zip_with(
            self.languages,
            self.overall,
            lambda code, prob: (code == hint).cast("int") * _INITIAL_TRUST
            + prob * (1 - _INITIAL_TRUST),
        )
        return when(array_contains(self.languages, hint), hint_prior).otherwise(
            self.overall
        )

    def _smoothed(self, counts: Column | str) -> Column:
        return zip_with(
            counts, "prior", lambda count, prob: count + self._smoothing * prob
        )

    def _updated(self, df: DataFrame, counts: Column) -> DataFrame:
        """Replace ``prior`` with its Dirichlet posterior mean given ``counts``."""
        return _normalize_array(df.withColumn("prior", self._smoothed(counts)), "prior")


def _with_scaled_likelihoods(df: DataFrame) -> DataFrame:
    """Replace ``logs`` with normalized likelihoods in ``belief``; null for text without letters."""
    with_max_df = df.withColumn("peak", array_max("logs"))
    scaled = transform("logs", lambda value: exp(value - col("peak")))
    likelihoods = when(exists("logs", lambda value: value != 0), scaled)
    return _normalize_array(
        with_max_df.withColumn("belief", likelihoods), "belief"
    ).drop("logs", "peak")


def _normalize_array(df: DataFrame, col_name: str) -> DataFrame:
    probs = transform(col_name, lambda value: value / col("total"))
    return (
        df.withColumn("total", _array_sum(col_name))
        .withColumn(col_name, probs)
        .drop("total")
    )


def _array_sum(col_name: str) -> Column:
    return aggregate(col_name, lit(0.0), lambda acc, x: acc + x)


def _array_multiply(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _array_subtract_clamped(left: str, right: str) -> Column:
    # Clamp at zero so that floating-point error cannot produce a negative count.
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))
