"""Rules that map plans to subscription tiers and match scores to quality bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vagalake.functions.values import case_when, nan_to_null

UNKNOWN_TIER = "Não Consta"
FREE_TIER = "Gratuito"
LEGACY_FREE_TIER = "Gratuito (antigo)"
LEGACY_PAID_TIER = "Pagantes (antigo)"

# Maps plan name substrings to paid tiers. The first match takes precedence.
PAID_TIER_MARKERS = {"basic": "Pro Básico", "pro+": "Pro+", "upgrade": "Pro"}

PAID_TIERS = (*PAID_TIER_MARKERS.values(), LEGACY_PAID_TIER)
FREE_TIERS = (FREE_TIER, LEGACY_FREE_TIER)

QUALIFIED_SCORE_THRESHOLD = 0.65
HIGHLY_QUALIFIED_SCORE_THRESHOLD = 0.75


def subscription_tier(plan_name: Column, price: Column) -> Column:
    """Map a plan to one of the seven tiers, never null. Limited plans count as free regardless of price."""
    name = F.lower(plan_name)
    price = nan_to_null(price)
    paid_tier_rules = [
        (name.contains(marker), tier) for marker, tier in PAID_TIER_MARKERS.items()
    ]
    rules = [
        (name.isNull() | name.contains("none"), UNKNOWN_TIER),
        (name.contains("limitad"), FREE_TIER),
        (price > 0, case_when(paid_tier_rules, LEGACY_PAID_TIER)),
        (price == 0, LEGACY_FREE_TIER),
    ]
    return case_when(rules, UNKNOWN_TIER)


def paid_flag(tier: Column) -> Column:
    """Return 1 for a paid tier, 0 for a free tier, or null if the tier is unknown."""
    return F.when(tier.isin(*PAID_TIERS), 1).when(tier.isin(*FREE_TIERS), 0)


def score_band(score: Column) -> Column:
    """Bucket a CV-to-job match score into a quality band. Returns null if the score is missing."""
    score = nan_to_null(score)
    return (
        F.when(score < QUALIFIED_SCORE_THRESHOLD, "Apply Não-Qualificado")
        .when(score < HIGHLY_QUALIFIED_SCORE_THRESHOLD, "Apply Minimamente Qualificado")
        .when(score.isNotNull(), "Apply Altamente Qualificado")
    )
