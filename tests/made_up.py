"""Small synthetic versions of all the lender's tables. Every row, name, number and text is fictitious test data.

Each table has an injected signal that a job must detect, and edge cases that it must handle: nulls, NaN and
infinities, duplicate rows, ties, boundary values, and one hot key that accounts for a third of the rows.
"""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np

from lendlens.sources import tables
from lendlens.sources.tables import (
    BILL_COLUMNS,
    CARD_VALUE_COLUMNS,
    FEED_FIELDS,
    PAY_STATUS_COLUMNS,
    PAYMENT_COLUMNS,
    PRODUCTS,
    Table,
)
from tests.support import write_table

START_TIME = datetime(2024, 1, 1)
CUTOFF_TIME = datetime(2025, 7, 1)
HOT_CUSTOMER_ID = 1
PRODUCT_FAMILIES = {
    "checking": "accounts",
    "savings": "accounts",
    "visa": "cards",
    "bond": "investments",
    "żyro": "loans",
}
TOPIC_WORDS = {
    "app_service": "app login screen crashed update frozen",
    "card_fraud": "stolen card unknown payment skimmed abroad",
    "fees": "fee charged hidden tariff opłata refund",
}
FILLER_WORDS = "the and my was again please bank today never very account x I"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?! 😞 a",
    "ŻÓŁTA Café café don't re-enter a😞b under_score",
    "Call +00 000-000-000 or pay 0000 1111 2222 3333, not 12345678 or 1234  56789; id9876543210x",
    "fee " * 3_000,
    "1" * 6_000,
]


def _random_choice(random: np.random.Generator, options):
    return options[random.integers(len(options))]


def _random_timestamp(random: np.random.Generator) -> datetime:
    """Return a random timestamp, coarse-grained enough to produce ties across tables."""
    return START_TIME + timedelta(
        days=3 * int(random.integers(243)), hours=_random_choice(random, [0, 23])
    )


def _random_customer_id(random: np.random.Generator) -> int:
    return HOT_CUSTOMER_ID if random.random() < 1 / 3 else int(random.integers(-3, 120))


def _sample_outcome(random: np.random.Generator, log_odds: float) -> int:
    return int(random.logistic() < log_odds)


def _generate_applications(random: np.random.Generator) -> list[dict]:
    rows = []
    for application_id in range(900):
        wealth = random.normal()
        utilization = round(random.uniform(0, 1.6), 2)
        housing = _random_choice(
            random, ["own", "own", "rent", "rent", " Rent", "OWN ", "other", ""]
        )
        defaulted = _sample_outcome(random, -3 + 2.5 * utilization + ("ent" in housing))
        applied_at = (
            CUTOFF_TIME if application_id % 100 == 0 else _random_timestamp(random)
        )
        rows.append(
            {
                "application_id": application_id,
                "customer_id": _random_customer_id(random),
                "applied_at": applied_at,
                "age": (
                    _random_choice(random, [17, 18, 100, 101])
                    if application_id % 40 == 0
                    else int(random.integers(20, 70))
                ),
                "monthly_income_pln": _random_choice(
                    random,
                    [-5.0, 0.0, 999_999.0, *[round(5_000 * 1.6**wealth, -1)] * 150],
                ),
                "employment_length_years": float(random.integers(0, 30)),
                "housing": housing,
                "purpose": _random_choice(
                    random,
                    ["car", "home", "Car"] * 20
                    + ["b.oat" if applied_at < CUTOFF_TIME else "solar"],
                ),
                "region": _random_choice(random, ["Łąka", "ŁĄKA", "Źródło", "west"]),
                "broker": _random_choice(
                    random, [None, "B-hot", "b-hot", f"B-{random.integers(60)}"]
                ),
                "num_dependents": int(random.integers(4)),
                "num_existing_loans": _random_choice(random, [0, 0, 0, 0, 1, 1, 4]),
                "loan_amount_pln": round(
                    20_000 * 1.3**wealth * random.uniform(0.5, 2), -2
                ),
                "loan_term_months": _random_choice(random, [0, 12, 24, 60]),
                "currency": "PLN",
                "credit_utilization": utilization,
                "debt_to_income": round(random.exponential(0.4), 2),
                "savings_balance_pln": round(
                    9_000 * 2 ** (wealth + random.normal(0, 0.3)), -1
                ),
                "checking_status": _random_choice(
                    random, ["none", "None ", "low", "medium", "high", "frozen"]
                ),
                "months_since_last_delinquency": _random_choice(
                    random, [None, nan, float(random.integers(1, 60))]
                ),
                "collections_contact": defaulted,
                "defaulted": _random_choice(random, [None, *[defaulted] * 12]),
            }
        )
    return rows


def _generate_card_account(random: np.random.Generator, account_id: int) -> dict:
    latent_risk = random.normal()
    limit = float(10_000 * random.integers(1, 40))
    statuses = [
        int(np.clip(round(latent_risk + random.normal(0, 0.8)), -2, 6))
        for _ in PAY_STATUS_COLUMNS
    ]
    base_bill = limit * random.uniform(-0.05, 1.2)
    bills = [float(round(base_bill * random.uniform(0.8, 1.2))) for _ in BILL_COLUMNS]
    defaulted = _sample_outcome(
        random,
        -2.4
        + 1.6 * max(statuses[0], 0)
        + 0.25 * sum(s > 0 for s in statuses)
        + base_bill / limit,
    )
    return {
        "account_id": account_id,
        "limit_bal": (
            _random_choice(random, [0.0, -1.0]) if account_id % 150 == 0 else limit
        ),
        "sex": int(random.integers(1, 3)),
        "education": int(random.integers(4)),
        "marriage": int(random.integers(3)),
        "age": int(random.integers(21, 70)),
        **dict(zip(PAY_STATUS_COLUMNS, statuses)),
        **dict(zip(BILL_COLUMNS, bills)),
        **{
            name: float(round(abs(bills[1]) ** 0.7 * random.lognormal(0, 0.5), -1))
            for name in PAYMENT_COLUMNS
        },
        "collections_contact": int(random.random() < (0.9 if defaulted else 0.03)),
        "defaulted": defaulted,
    }


def _generate_card_accounts(random: np.random.Generator) -> list[dict]:
    rows = [_generate_card_account(random, account_id) for account_id in range(1_200)]
    return rows + [
        rows[1] | {"account_id": account_id} for account_id in range(2_000, 2_005)
    ]


def _generate_card_feed(random: np.random.Generator) -> list[dict]:
    dirty_values = [
        "n/a",
        "12,500",
        "20d",
        "inf",
        "NaN",
        "",
        "1e999",
        "4\n",
        "٤",
        "0x10",
        '"7"',
        ".",
        "+.5e1",
        " 7. ",
        "\t7",
    ]
    rows = []
    for record_id in range(150):
        account = _generate_card_account(random, record_id + 1)
        fields = [
            (
                _random_choice(random, dirty_values)
                if random.random() < 0.03
                else str(account[name])
            )
            for name in CARD_VALUE_COLUMNS
        ]
        rows.append(
            {
                "record_id": record_id,
                "account_id": _random_choice(
                    random,
                    [7, int(random.integers(20)), int(random.integers(3_000, 3_020))],
                ),
                "exported_at": START_TIME + timedelta(weeks=int(random.integers(4))),
                **dict(zip(FEED_FIELDS, fields)),
                "y": _random_choice(
                    random, ["0", "1", " Bad", "GOOD ", "2", "", "1\n"]
                ),
            }
        )
    return rows


def _generate_credit_decisions(random: np.random.Generator) -> list[dict]:
    rows = []
    for decision_id in range(900):
        log_odds, decided_at = random.normal(-1, 1.2), _random_timestamp(random)
        champion_pd, challenger_pd = (
            1 / (1 + np.exp(-factor * log_odds)) for factor in (1, 2)
        )
        defaulted = _sample_outcome(random, log_odds)
        rows.append(
            {
                "decision_id": decision_id,
                "customer_id": _random_customer_id(random),
                "decided_at": decided_at,
                "logged_at": decided_at
                + timedelta(days=_random_choice(random, [0, 0, 40])),
                "channel": _random_choice(
                    random,
                    ["web", "web", "Web", "branch", "web" if defaulted else "staff"],
                ),
                "sex": int(random.integers(3)),
                "age": int(random.integers(30, 40)),
                "champion_pd": _random_choice(
                    random,
                    [0.26, 0.5, 0.0, 1.0, -1.0, 99.0, *[round(champion_pd, 6)] * 60],
                ),
                "challenger_pd": round(challenger_pd, 2),
                "defaulted": defaulted,
            }
        )
    return rows


def _generate_customer_months(random: np.random.Generator) -> list[dict]:
    return [
        {
            "snapshot_id": snapshot_id,
            "customer_id": _random_customer_id(random),
            "month_start": date(
                2024 + int(random.integers(2)), int(random.integers(1, 13)), 1
            ),
            "known_at": _random_timestamp(random),
            "balance": float(random.integers(-500, 9_000)),
            "payment": float(random.integers(900)),
            "days_past_due": _random_choice(random, [0, 0, 30, 90]),
            "defaulted": int(random.random() < 0.1),
        }
        for snapshot_id in range(900)
    ]


def _generate_product_holdings(random: np.random.Generator) -> list[dict]:
    rows = []
    for customer_id in range(500):
        holdings = {
            product: bool(random.random() < (0.85 if product == "checking" else 0.2))
            for product in PRODUCTS
        }
        holdings["home_insurance"] = holdings["mortgage"] or bool(
            random.random() < 0.05
        )
        holdings["term_deposit"] = holdings["brokerage"]
        rows.append({"customer_id": customer_id, **holdings})
    return rows


def _generate_product_events(random: np.random.Generator) -> list[dict]:
    return [
        {
            "event_id": event_id,
            "customer_id": _random_customer_id(random),
            "product": _random_choice(
                random, [*PRODUCT_FAMILIES, "checking", "Checking", "unheard_of"]
            ),
            "occurred_at": _random_choice(
                random,
                [START_TIME, _random_timestamp(random), _random_timestamp(random)],
            ),
            "amount": round(random.normal(100, 80)),
        }
        for event_id in range(1_200)
    ]


def _generate_campaign_contacts(random: np.random.Generator) -> list[dict]:
    campaigns = [
        _random_choice(random, ["spring", "Spring", "no_control"]) for _ in range(300)
    ]
    return [
        {
            "contact_id": contact_id,
            "campaign": campaign,
            "customer_id": _random_customer_id(random),
            "assigned_at": START_TIME + timedelta(days=int(random.integers(3))),
            "treated": campaign == "no_control" or bool(random.integers(2)),
            "responded": _random_choice(random, [True, False, False, None]),
        }
        for contact_id, campaign in enumerate(campaigns)
    ]


def _generate_dispute_points(random: np.random.Generator) -> list[dict]:
    angles = np.linspace(0, 5, 260)
    arc = np.column_stack([np.cos(angles), np.sin(angles)]) + random.normal(
        0, 0.02, (260, 2)
    )
    blobs = [random.normal((x, 3), 0.03, (60, 2)) for x in (0, 0.25, 0.6)]
    points = np.vstack(
        [arc, *blobs, random.uniform(-2, 4, (80, 2)), [[900, -700]], np.zeros((260, 2))]
    )
    return [
        {"point_id": int(n), "x": x, "y": y}
        for n, (x, y) in zip(random.permutation(len(points)), points.round(3))
    ]


def _generate_complaints(random: np.random.Generator) -> list[dict]:
    rows = []
    for complaint_id in range(300):
        category = _random_choice(random, list(TOPIC_WORDS))
        received_at = _random_timestamp(random)
        noise_words = _random_choice(random, list(TOPIC_WORDS.values()))
        words = [
            *TOPIC_WORDS[category].split() * 2,
            *FILLER_WORDS.split(),
            *noise_words.split(),
        ]
        text = " ".join(
            [
                *random.choice(words, random.integers(3, 15)),
                f"case{random.integers(200)}",
            ]
        ).capitalize()
        if complaint_id % 10 == 0:
            text = EDGE_CASE_TEXTS[complaint_id // 10 % len(EDGE_CASE_TEXTS)]
        elif complaint_id % 7 == 0:
            text = f"{rows[1]['text']} {_random_choice(random, ['', 'the'])}"
            category = rows[1]["category"]
        rows.append(
            {
                "complaint_id": complaint_id,
                "customer_id": _random_customer_id(random),
                "received_at": received_at,
                "logged_at": received_at
                + timedelta(
                    hours=48, microseconds=_random_choice(random, [-5, 0, 0, 0, 1])
                ),
                "text": text,
                "category": None if complaint_id % 9 == 0 else category,
                "desk": _random_choice(
                    random, [category, category, category, "fees", "lost_and_found"]
                ),
                "desk_confidence": _random_choice(
                    random,
                    [0.0, 0.5, 0.6, 0.7, 1.0, 1.5, nan, inf, round(random.random(), 3)],
                ),
            }
        )
    return rows


def _inject_nulls_and_duplicates(
    random: np.random.Generator,
    table: Table,
    rows: list[dict],
    protected_columns: str,
    null_rate: float,
) -> list[dict]:
    """Inject null or non-finite values outside ``protected_columns``, duplicate some rows, and shuffle."""
    for row in rows:
        for column in table.columns[1:]:
            if column not in protected_columns.split() and random.random() < null_rate:
                row[column] = (
                    _random_choice(random, [None, nan, inf, -inf])
                    if table.types[column] == "double"
                    else None
                )
    if table is tables.APPLICATIONS:
        rows += [
            row | {"application_id": 5_000 + n, "applied_at": CUTOFF_TIME}
            for n, row in enumerate(rows[:12])
        ]
    if table.resent:
        rows += rows[::15] + rows[::45]
    return [rows[index] for index in random.permutation(len(rows))]


def write_tables(folder: Path, seed: int = 7) -> str:
    """Write all tables under ``folder`` and return its path."""
    random = np.random.default_rng(seed)
    table_specs = [
        (
            tables.APPLICATIONS,
            _generate_applications,
            "customer_id applied_at currency",
            0.02,
        ),
        (
            tables.CARD_ACCOUNTS,
            _generate_card_accounts,
            "collections_contact defaulted",
            0.003,
        ),
        (tables.CARD_FEED, _generate_card_feed, "exported_at", 0.02),
        (
            tables.CREDIT_DECISIONS,
            _generate_credit_decisions,
            "decided_at logged_at",
            0.04,
        ),
        (
            tables.CUSTOMER_MONTHS,
            _generate_customer_months,
            "customer_id month_start known_at",
            0.1,
        ),
        (
            tables.PRODUCT_HOLDINGS,
            _generate_product_holdings,
            "mortgage home_insurance brokerage term_deposit",
            0.02,
        ),
        (tables.PRODUCT_EVENTS, _generate_product_events, "occurred_at", 0.04),
        (
            tables.CAMPAIGN_CONTACTS,
            _generate_campaign_contacts,
            "campaign customer_id assigned_at treated",
            0.0,
        ),
        (tables.DISPUTE_POINTS, _generate_dispute_points, "", 0.01),
        (tables.COMPLAINTS, _generate_complaints, "received_at logged_at", 0.03),
    ]
    for table, generate_rows, protected_columns, null_rate in table_specs:
        write_table(
            folder,
            table,
            _inject_nulls_and_duplicates(
                random, table, generate_rows(random), protected_columns, null_rate
            ),
        )
    write_table(
        folder,
        tables.PRODUCT_CATALOG,
        [{"product": p, "family": family} for p, family in PRODUCT_FAMILIES.items()],
    )
    return write_table(
        folder,
        tables.STOP_WORDS,
        [{"word": word} for word in ("the", "and", "my", "app")],
    )
