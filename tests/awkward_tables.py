"""Generate a small marketplace dataset of edge cases: ties, boundary values, nulls, duplicates and malformed JSON.

All data is synthetic, including the corrupted bodies and timestamps. Values are sampled from
very small pools to force frequent collisions between rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.frames import create_arrow_table
from vagalake.sources.tables import SCHEMAS

NAN = float("nan")
DAYS = [
    date.fromisoformat(day)
    for day in """2022-09-30 2022-10-01 2023-01-01 2023-03-31 2023-04-01 2023-09-30 2023-10-01 2023-10-08
    2023-10-15 2023-10-31 2023-12-31 2024-01-01 2024-02-29 2024-03-03 2024-03-04 2024-03-31 2024-04-01""".split()
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=23, minutes=30),
    timedelta(hours=23, minutes=59, seconds=59),
    timedelta(hours=23, minutes=59, seconds=59.5),
]
USERS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -9, None]
JOBS = [1, 1, 1, 2, 3, 4, 5, 6, None]
EMPLOYERS = [10, 10, 11, 12, 901, None]
SCORES = [0.75, 0.65, 0.649, 0.2, 0.9, 0.0, NAN, None]
KEYWORDS = [
    *"Vendedor vendedora VENDEDORES vendedr vendedro enfermeiras enfermeiro de ...".split(),
    *[
        "Técnico/Elétrica!",
        "C++ .NET",
        "programador c#",
        "Não Auxiliar de Produção 2º",
        "cargo:(ti)",
        "",
        None,
    ],
    *[
        "auxiliar\tde\u00a0vendas ",
        "te\u0301cnico 🙂",
        "求人",
        "straße ﬁscal",
        "rapidamente a a felicidade",
    ],
]
FILTERS = [
    {},
    None,
    [],
    {"is_premium_job_ad": True},
    {"work_model": None, "segment_id": [2, 11], "is_premium_job_ad": False},
    {"work_model": 'híbrido "x" 🙂', "commute_minutes": 15},
    {
        "zone": ["sul 🙂", "\\uD83D"],
        "geolocation": {"lon": -53.125, "lat": 1},
        "city_id": "7",
    },
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all twelve source tables. Requires an active SparkSession to parse their DDL schemas."""
    for name, rows in _MarketplaceGenerator(seed).tables().items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


class _MarketplaceGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *pools):
        values = tuple(self.random.choice(pool) for pool in pools)
        return values if len(pools) > 1 else values[0]

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.08 else default

    def moment(self) -> datetime:
        return datetime.combine(self.pick(DAYS), datetime.min.time()) + self.pick(
            TIMES_OF_DAY
        )

    def key(self, num_keys: int) -> int | None:
        return self.mostly(self.random.randrange(num_keys), None, 999)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def tables(self) -> dict[str, list[tuple]]:
        dims = self.dimensions()
        num_dates, num_types, num_origins, num_plans, num_attendants = (
            len(rows) for rows in dims.values()
        )

        def make_application() -> tuple:
            foreign_keys = (self.key(num_origins), self.key(3), self.key(num_plans))
            applied_at = self.mostly(self.moment(), None)
            return (
                self.random.randrange(400),
                applied_at,
                *self.pick(USERS, JOBS),
                *foreign_keys,
                self.pick(SCORES),
            )

        def make_contact(contact_id: int) -> tuple:
            contacted_at = self.moment()
            date_key = self.mostly(
                DAYS.index(contacted_at.date()), *range(num_dates), None, 999
            )
            entity_ids = self.pick(USERS, JOBS, EMPLOYERS, EMPLOYERS)
            return (
                contact_id,
                *entity_ids,
                self.key(num_types),
                1,
                date_key,
                self.mostly(contacted_at, None),
            )

        def make_subscription() -> tuple:
            end = self.mostly(
                self.moment(), None, datetime(2099, 12, 31, 23, 59, 59), datetime.max
            )
            return (
                self.pick([1, 1, 2, 3, 4, 5, 6, -9, 20, 21]),
                self.key(6),
                self.moment(),
                end,
            )

        facts = {
            "applies_src": [(*make_application(), self.moment()) for _ in range(500)],
            "attempts_src": [make_application() for _ in range(200)],
            "postings_src": [
                (
                    *self.pick(JOBS[:-1], EMPLOYERS),
                    self.mostly(self.moment(), None),
                    self.key(num_attendants),
                )
                for _ in range(80)
            ],
            "active_jobs_src": [
                (
                    self.pick(JOBS[:-1]),
                    self.key(num_dates),
                    self.key(2),
                    self.key(2),
                    self.key(num_attendants),
                )
                for _ in range(150)
            ],
            "subscription_history": [make_subscription() for _ in range(60)],
            "request_logs": [self.request() for _ in range(3000)],
        }
        facts_with_duplicates = {
            name: self.with_copies(rows) for name, rows in facts.items()
        }
        return (
            dims
            | facts_with_duplicates
            | {"contacts_src": [make_contact(i) for i in range(400)]}
        )

    def dimensions(self) -> dict[str, list[tuple]]:
        actions = [
            "Marcação",
            " Marcação\u00a0",
            "marcação",
            "\tEnvio de mensagem (lote)\n",
            "",
            None,
        ]
        products = [
            "Triagem",
            "Triagem ",
            "Vagas Gratis",
            "Recrutamento Perfeito",
            " ",
            None,
        ]
        codes = [
            "app-busca",
            "Sugestao-de-vagas",
            "aviso",
            "AUTO-APPLY",
            "vagas-similares",
            "x",
            "",
            None,
        ]
        devices = [
            [(0, "App"), (1, None), (0, "Site"), (1, "Site"), (None, "?")],
            [None, (2, "Site")],
            [],
            None,
        ]
        plan_names = [
            "Basic",
            "PRO+ upgrade",
            "Upgrade",
            "Ilimitada",
            " Básico ",
            "None",
            None,
        ]
        organisations = ["API", "api", "Interno", "Interno", "Interno ", None]
        return {
            "dim_date": [
                (key, day, self.pick([True, False, None]))
                for key, day in enumerate([*DAYS, DAYS[2], None])
            ],
            "dim_contact_type": [
                (key, *self.pick(actions, products)) for key in range(30)
            ],
            "dim_origin": [
                (
                    key,
                    *self.pick(
                        codes,
                        ["manual"] * 4 + ["Super-Apply", None],
                        ["EMAIL", "", None],
                        devices,
                    ),
                )
                for key in range(24)
            ],
            "plan_history": [
                (
                    key,
                    key % 5,
                    *self.pick(plan_names, [9.9, 9.9, 20.0, 0.0, -1.0, NAN, None]),
                    self.moment(),
                    end,
                )
                for key, end in enumerate(
                    self.mostly(self.moment(), None) for _ in range(30)
                )
            ],
            "dim_attendant": list(enumerate(organisations)),
        }

    def request(self) -> tuple:
        make_request = self.pick(
            [self.job_search] * 3 + [self.cv_search, self.rank, self.other]
        )
        engine, uri, body, response, result_count = make_request()
        local_time = self.moment()
        utc_time = local_time + timedelta(hours=3)
        timestamps = [f"{utc_time.isoformat()}Z", f"{local_time.isoformat()}-03:00"]
        edge_case_timestamps = [
            None,
            "-",
            local_time.isoformat(),
            "2024-02-30T10:00:00Z",
            "2018-01-15T01:00:00Z",
        ]
        timestamp = self.mostly(self.pick(timestamps), *edge_case_timestamps)
        partition_date = self.mostly(
            self.pick([utc_time, local_time]).date().isoformat(),
            "0000-00-00",
            "2024-3-04",
            "2023-02-29",
        )
        result_ids = ",".join(
            self.random.choices(
                ["1", "2", "3", "4", "5", "02", " 3", ""], k=self.random.randrange(6)
            )
        )
        return (
            timestamp,
            self.mostly(engine, None),
            self.mostly(engine, None),
            self.mostly(
                uri, None, f"{uri}/auto-apply", f"{uri}/related-search", f"/hirer{uri}"
            ),
            self.mostly(
                "200", None, "500", "503", "404", "101", "600", "0", "200 ", "-"
            ),
            self.text(body),
            self.text(response),
            self.mostly(result_ids, None),
            self.text(result_count),
            self.pick(
                [
                    "cargo:a,livre, cidade:b",
                    "profissão:x",
                    "nome da empresa_1:x:y",
                    "livre,",
                    "",
                    None,
                ]
            ),
            self.pick(["true", "FALSE", "1", "0", "yes", "", None]),
            *partition_date.split("-"),
        )

    def text(self, value: object) -> str | None:
        if value is None:
            return None
        text = json.dumps(
            value, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        truncated = text[: self.random.randrange(len(text))]
        return self.mostly(
            text,
            None,
            "",
            "[]",
            f"[{text}]",
            truncated,
            truncated,
            f"{text} x",
            f"{text}}}",
        )

    def loose(self, number: int | None) -> object:
        return self.mostly(number, str(number), str(number), "undefined")

    def job_search(self) -> tuple:
        body = {
            "user": self.mostly(
                {"candidate_id": self.loose(self.pick(USERS))}, {}, "anonymous"
            ),
            "api": {
                "origin": self.mostly("web_search", "comm_jobalert", None),
                "service": self.mostly("search", "x"),
            },
            "browser": self.pick([{"device": "app"}, {}, None]),
            "query": {
                "keywords": self.pick(KEYWORDS),
                "filters": {"jobs": self.pick(FILTERS)},
            },
        }
        return (
            "job-search",
            "/1.0/search/jobs",
            body,
            None,
            {"jobAds": self.mostly(3, "3", 0, None)},
        )

    def cv_search(self) -> tuple:
        plans = self.pick([[{"id": 1, "name": "Plena"}, {"id": "2"}, None], [], None])
        company = {"id": self.loose(self.pick(EMPLOYERS)), "subscriptions": plans}
        body = {
            "user": {"id": self.loose(self.pick(EMPLOYERS)), "company": company},
            "api": {"origin": self.mostly("recruiter_site", "Recruiter_Site")},
            "query": {
                "keywords": self.pick(KEYWORDS),
                "filters": {"cvs": self.pick(FILTERS)},
            },
        }
        cvs = [
            {
                "cv_id": cv_id,
                "usr_id": self.loose(self.pick(USERS)),
                "standoutLevel": self.pick([100, 400, None]),
            }
            for cv_id in range(self.random.randrange(4))
        ]
        return (
            "talent-search",
            "/1.0/resumes/search",
            body,
            self.mostly({"cvs": cvs}, {}),
            len(cvs),
        )

    def rank(self) -> tuple:
        positions = [
            {
                "job_id": self.pick(JOBS),
                "candidate_id": self.pick(USERS),
                "non-paying_position": position,
                "score": self.pick([0.63, 0.0001, -12345678.5, 1, None]),
                "position": self.pick([{"100": 7, "400": "2"}, None]),
                "label": self.pick(["topo", 'a":1.5,', None]),
            }
            for position in range(self.random.randrange(3))
        ]
        response = {
            "positions": positions,
            "errors": self.pick([[{"job_id": 1, "error_id": 2}, {}], [], None]),
        }
        return (
            "cv-position",
            "/cv_rank_position/",
            {"origin": self.pick(["offer", None])},
            response,
            None,
        )

    def other(self) -> tuple:
        engine = self.pick(
            [
                "recs-delivery",
                "recs-candidate",
                "recs-hirer",
                "similar-jobs",
                "hirer-scorer",
                "x",
            ]
        )
        route, mailing = self.pick(
            ["registry", "recs", "queue"],
            ["aviso_de_vagas", "sugestao_delivery_inativos"],
        )
        origin = self.pick(
            ["sugestao", "aviso_de_vagas", "triagem-auto", "rp-light", None]
        )
        return (
            engine,
            f"/v2/delivery/{route}/{mailing}?batch=1",
            {"context": {"origin": origin}},
            None,
            None,
        )
