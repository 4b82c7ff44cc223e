"""Deployment-specific settings, with the marketplace's standard values as defaults."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from vagalake.days import Month
from vagalake.sources.jdbc import Warehouse

REPORT_MONTH = Month(2024, 3)

# Bulk senders, excluded because their contact volume would skew the report.
BLOCKED_EMPLOYERS = (901, 902)

# Source channels whose job ads count as postings.
COUNTED_ORGANISATIONS = ("Espontânea", "Interno", "API", "Agregador", "Convertida")

# Lookback windows relative to the report month, as (months back, years back).
HISTORY_WINDOW = (11, 2)
REPORT_WINDOW = (5, 1)
HEALTH_WINDOW = (5, 0)
KEYWORD_WINDOW = (2, 1)

# Maximum inactivity gap between consecutive searches in the same session.
SESSION_GAP = timedelta(minutes=30)

# Maximum time after an application within which a contact counts as a response to it.
RESPONSE_WINDOW = timedelta(days=14)


@dataclass(frozen=True)
class LogSettings:
    """Request log settings: the target time zone for timestamps, and the service and client names used in the log."""

    time_zone: str = "America/Sao_Paulo"

    job_search: str = "job-search"
    cv_search: str = "talent-search"
    cv_ranking: str = "cv-position"
    delivery: str = "recs-delivery"
    recommenders: Sequence[str] = ("recs-candidate", "recs-hirer")
    similar_jobs: str = "similar-jobs"
    hirer_scorer: str = "hirer-scorer"

    # Clients that send user-initiated searches, as opposed to alerts and other automated callers.
    job_search_origins: Sequence[str] = (
        "web_search",
        "ios_search",
        "android_search",
        "cloud_search",
        "candidate_area",
    )
    cv_search_origins: Sequence[str] = ("recruiter_site",)


DEFAULT_LOG_SETTINGS = LogSettings()


@dataclass(frozen=True)
class LoadSettings:
    """Settings for loading source data into lake datasets.

    Attributes:
        log: request log parsing settings.
        organisations: the organisations whose ads count as job postings.
        every_filter_key: whether enriched searches get a column for every filter key in the data, in addition to
            the declared keys. Use ``Lake.read_all_columns`` to read the extra columns.
        warehouse: a SQL database to read warehouse tables from instead of the source directory.
    """

    log: LogSettings = DEFAULT_LOG_SETTINGS
    organisations: Sequence[str] = COUNTED_ORGANISATIONS
    every_filter_key: bool = False
    warehouse: Warehouse | None = None

    @classmethod
    def from_json(cls, text: str) -> LoadSettings:
        """Parse settings from a JSON object with matching field names. Omitted fields keep their defaults."""
        classes = {"log": LogSettings, "warehouse": Warehouse}
        return cls(
            **{
                key: classes[key](**value) if key in classes else value
                for key, value in json.loads(text).items()
            }
        )


DEFAULT_SETTINGS = LoadSettings()
