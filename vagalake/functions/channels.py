"""Product channel attribution for job applications and logged requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vagalake.functions.values import contains_any, case_when

JOB_SEARCH = "Busca de Vagas"
JOB_ALERT = "Aviso de Vagas"
CV_SEARCH = "Recrutamento Perfeito"
OTHER = "Outros"

# The channels that have their own pages in the report.
CANDIDATE_CHANNELS = (
    JOB_SEARCH,
    "Sugestão de Vagas",
    "Sugestão Delivery",
    JOB_ALERT,
    "Vagas Similares",
    "Auto-Apply",
)
HIRER_CHANNELS = (CV_SEARCH, "Vagas Gratis", "Triagem")

# Application route substrings by channel. The first match takes precedence.
ROUTE_FRAGMENTS = {
    JOB_SEARCH: ("busca-de-vagas", "caixa-de-busca-home-logada"),
    "Sugestão de Vagas": (
        "sugestao-de-vagas",
        "app-recomendacao-vagas",
        "recomendacao-de-vagas",
    ),
    "Sugestão Delivery": ("sugestao-delivery",),
    JOB_ALERT: ("avisos-e-buscas-salvas", "aviso-delivery"),
    "Push Notification": ("convite-candidato-compativel",),
    "Vagas Similares": ("vagas-similares",),
}

# Request log traffic origins by channel.
TRAFFIC_ORIGINS = {
    JOB_SEARCH: ("busca_de_vagas",),
    "Sugestão de Vagas": ("sugestao", "app_home_candidate", "sugestao_mobile"),
    "Sugestão Delivery": (
        "sugestao_delivery_ativos",
        "registry_sugestao_delivery_ativos",
    ),
    "Vagas Similares": ("similar_jobs",),
    "Auto-Apply": ("auto_apply",),
    "Vagas Gratis": ("vagas_gratis",),
    "Triagem": ("triagem-auto",),
    "RP Light": ("rp-light",),
    CV_SEARCH: ("talent_search",),
}

# These origins count as job alerts only when reported by a service that sends alerts.
JOB_ALERT_ORIGINS = ("aviso_de_vagas", "registry_aviso_de_vagas")

# HTTP status classes, from 1xx to 5xx.
CLIENT_ERROR = "Client Error"
SERVER_ERROR = "Server Error"
STATUS_CLASSES = ["Information", "Success", "Redirect", CLIENT_ERROR, SERVER_ERROR]


def apply_channel(
    origin_code: Column, send_channel_code: Column, access_code: Column
) -> Column:
    """Map an application origin to a non-null channel. Matching is case-insensitive but accent-sensitive."""
    origin = F.lower(origin_code)
    access = F.lower(access_code)
    route = (
        F.when(
            origin.contains("sugestao") & access.contains("email"), "sugestao-delivery"
        )
        .when(origin.contains("aviso") & access.isNotNull(), "aviso-delivery")
        .when(origin.contains("app-busca"), "busca-de-vagas")
        .otherwise(origin)
    )
    rules = [
        (route == "", OTHER),
        (route == "auto-apply", "Auto-Apply"),
        (F.lower(send_channel_code) == "super-apply", "Super-Apply"),
        *(
            (contains_any(route, fragments), channel)
            for channel, fragments in ROUTE_FRAGMENTS.items()
        ),
    ]
    return case_when(rules, OTHER)


def service_channel(origin: Column, sends_alerts: Column) -> Column:
    """Map a service's traffic origin to a non-null channel."""
    rules = [
        (origin.isin(*origins), channel) for channel, origins in TRAFFIC_ORIGINS.items()
    ]
    rules.append((origin.isin(*JOB_ALERT_ORIGINS) & sends_alerts, JOB_ALERT))
    return case_when(rules, OTHER)


def status_class(status: Column) -> Column:
    """Return the class of a three-digit HTTP status code (100-599), or null for any other value."""
    first_digit = F.substring(status, 1, 1).try_cast("int")
    return F.when(
        status.rlike(r"^[1-5]\d\d\z"), F.get(F.lit(STATUS_CLASSES), first_digit - 1)
    )
