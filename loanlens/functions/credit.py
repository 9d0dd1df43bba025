"""Credit-domain column expressions for ages, labels, arrears states and model decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date, when, year

# Label values used in application files.
RISK_LABEL, NO_RISK_LABEL = "Risk", "No Risk"
# Portfolio report labels for the two outcomes and the four loan amount bands.
LOSS_LABEL = "Pérdida (Default)"
GAIN_LABEL = "Ganancia (Pagado)"
BAND_LABELS = ("Bajo", "Medio", "Alto", "Muy Alto")

ARREARS_FROM_DAYS = 30
DEFAULT_AFTER_DAYS = 90
ARREARS_STATES = ("current", "d30", "d60", "default")


def birth_date_from_age(age: Column, as_of: Column | date) -> Column:
    """Approximate the birth date as 1 January of the birth year implied by ``age``."""
    return make_date(year(lit(as_of)) - age, lit(1), lit(1))


def age_from_birth_date(birth_date: Column, as_of: Column | date) -> Column:
    """Return the age reached in the year of ``as_of``, since most exact birthdays are unknown."""
    return year(lit(as_of)) - year(birth_date)


def risk_to_flag(risk: Column) -> Column:
    """Convert an application's risk label to a default flag, or null if unrecognized."""
    return when(risk == RISK_LABEL, True).when(risk == NO_RISK_LABEL, False)


def encode_gender(gender: Column) -> Column:
    """Encode an exact match of ``male`` as 1 and everything else, including null, as 0."""
    return gender.eqNullSafe("male").cast("int")


def flag_to_int(flag: Column) -> Column:
    """Cast a boolean flag to 1 or 0, preserving nulls."""
    return flag.cast("int")


def outcome_label(
    flag: Column, loss: str = LOSS_LABEL, gain: str = GAIN_LABEL
) -> Column:
    """Map a default flag to its portfolio report label."""
    return when(flag, loss).when(~flag, gain)


def verdict(alert: Column) -> Column:
    """Map a model's alert flag to ``alert`` or ``approved``, preserving nulls."""
    return when(alert, "alert").when(~alert, "approved")


def percentage(probability: Column) -> Column:
    """Convert a probability to a percentage rounded to two decimal places."""
    return F.round(probability * 100, 2)


def delinquency_flags(days_past_due: Column) -> dict[str, Column]:
    """Return the ``d30``, ``d60`` and ``d90`` flags: at least that many days past due."""
    return {f"d{days}": days_past_due >= days for days in (30, 60, 90)}


def in_arrears(days_past_due: Column) -> Column:
    """Check whether a loan is at least 30 days past due."""
    return days_past_due >= ARREARS_FROM_DAYS


def in_default(days_past_due: Column) -> Column:
    """Check whether a loan is more than 90 days past due."""
    return days_past_due > DEFAULT_AFTER_DAYS


def arrears_state(days_past_due: Column) -> Column:
    """Bucket days past due into one of ``ARREARS_STATES``, preserving nulls."""
    return (
        when(in_default(days_past_due), "default")
        .when(days_past_due >= 60, "d60")
        .when(in_arrears(days_past_due), "d30")
        .when(days_past_due.isNotNull(), "current")
    )
