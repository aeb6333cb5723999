"""Write small input tables for tests. All names, emails and corrupt lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendloom.sources.feeds import CUSTOMERS, FEEDS, GOOGLE, META
from spendloom.sources.tables import CHANNEL_SCHEMA, LINE_SCHEMA, SNAPSHOT_SCHEMA

SCHEMAS = {
    "meta_ads_spend": META.raw_schema,
    "google_ads_spend": GOOGLE.raw_schema,
    "customer_snapshots": SNAPSHOT_SCHEMA,
    "landing_lines": LINE_SCHEMA,
    "channel_mapping": CHANNEL_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
CHANNELS = [("meta", "Social", "Paid"), ("Google", "Retired", None)]
HEADERS = {feed.name: ",".join(feed.columns) for feed in FEEDS}


def march_time(day: int, hour: int = 6, minute: int = 0) -> datetime:
    """Return a timestamp on the given day of March 2025. Out-of-range days roll over."""
    return datetime(2025, 3, 1, hour, minute) + timedelta(day - 1)


def make_ad_row(
    day,
    campaign="a",
    amount=100,
    *,
    name="A",
    impressions=10,
    clicks=2,
    loaded=march_time(2),
):
    """Build a raw row for either ad feed."""
    return (day, campaign, name, impressions, clicks, amount, loaded)


def make_customer_row(
    customer_id, run_day: int, tier="free", email="a@x.example", **overrides
):
    """Build a snapshot row for a run in March, timestamped an hour before the run by default."""
    row = {
        "name": "Ann",
        "signup": "2024-05-01",
        "stamp": march_time(run_day, 5),
    } | overrides
    return (
        customer_id,
        email,
        row["name"],
        tier,
        row["signup"],
        row["stamp"],
        march_time(run_day),
    )


def make_delivery(
    tenant: str, feed: str, day: int, *lines: str, header=None, file="export.csv"
):
    """Build the landing rows for one file delivered on the given day in March."""
    file_lines = [HEADERS[feed] if header is None else header, *lines]
    return [
        (tenant, feed, march_time(day, 5), file, line_no, text)
        for line_no, text in enumerate(file_lines, 1)
    ]


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of an input table."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def read_table(data_dir: str, table: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    records = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [tuple(record.values()) for record in records]


def write_csv_files(folder: Path, lines: list[tuple]) -> None:
    """Write lines as CSV files in a landing folder. They must be grouped by file and in order."""
    for (tenant, feed, delivered_at, file_name), rows in groupby(
        lines, key=lambda line: line[:4]
    ):
        path = (
            folder
            / f"tenant={tenant}/feed={feed}/delivery={delivered_at:%Y%m%dT%H%M%S}"
            / file_name
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{row[-1]}\n" for row in rows), encoding="utf-8")


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write all five input tables. Omitted tables are empty, except the channel mapping."""
    for table in SCHEMAS:
        default = CHANNELS if table == "channel_mapping" else []
        write_table(folder / f"{table}.parquet", table, tables.get(table, default))
    return str(folder)


# Boundary values for type conversion, both valid and invalid.
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00",
        "2025-02-29",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "２０２４-01-05",
        "2024-02-29",
    ),
    *("2023-12-31", "2024-01-01", "2024-12-30", "2026-12-30", "2026-12-31"),
]
EDGE_CASE_TEXTS = [None, "", " a", "A", "é", "é", "～", "\U0001f680", 'say "hi", ok']
EDGE_CASE_COUNTS = [None, 0, -3, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1]
EDGE_CASE_CENTS = [None, 0, -1, -250, 10**12 - 1, 10**12, 1 - 10**12, -(2**63)]
EDGE_CASE_DOLLARS = [
    *(None, 0.0, -0.0, 1.005, 2.675, -1.005, -0.004, 0.005, 1e-9, 1e300),
    *(9999999999.994, 9999999999.995, float("nan"), float("inf"), float("-inf")),
]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1.50",
        "-0",
        "9" * 18,
        "9" * 19,
        "٣",
        "n/a",
    ),
    *(
        '"1"',
        '"a,""b"""',
        'a"b',
        '"a"b',
        '"open',
        "2025-02-30T00:00:00Z",
        "2025-03-01T24:00:00Z",
    ),
]


def write_fuzzed_inputs(folder: Path, seed: int) -> str:
    """Write random input tables with frequent key collisions and edge-case values."""
    rng = random.Random(seed)
    return write_inputs(
        folder,
        meta_ads_spend=_generate_ad_rows(
            rng, lambda: _maybe_edge_case(rng, rng.randrange(1, 9000), EDGE_CASE_CENTS)
        ),
        google_ads_spend=_generate_ad_rows(
            rng,
            lambda: _maybe_edge_case(
                rng, rng.randrange(90000) / 1000, EDGE_CASE_DOLLARS
            ),
        ),
        customer_snapshots=_generate_snapshot_rows(rng),
        landing_lines=_generate_landing_rows(rng),
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_ad_rows(rng: random.Random, amount) -> list[tuple]:
    rows = []
    for _ in range(900):
        day = date(2024, 12, 10) + timedelta(rng.randrange(110))
        lag = timedelta(
            _maybe_edge_case(rng, 1, [-2, 0, 9, 40]),
            hours=rng.choice([2, 3]),
            minutes=30,
        )
        loaded_at = datetime(day.year, day.month, day.day) + lag
        if loaded_at.day not in (5, 14, 15):
            row = (
                _maybe_edge_case(rng, day.isoformat(), EDGE_CASE_DATES),
                _maybe_edge_case(rng, rng.choice("aaabcdef"), EDGE_CASE_TEXTS),
                _maybe_edge_case(rng, f"name {day.month}", EDGE_CASE_TEXTS),
                _maybe_edge_case(rng, rng.randrange(2000), EDGE_CASE_COUNTS),
                _maybe_edge_case(rng, rng.randrange(65), EDGE_CASE_COUNTS),
                amount(),
                loaded_at,
            )
            rows += [row] * _maybe_edge_case(rng, 1, [2, 3])
    return rows


def _generate_snapshot_rows(rng: random.Random) -> list[tuple]:
    tiers = ["free", "starter", "growth", "enterprise"]
    run_times = [
        march_time(9, 2, 30),
        march_time(19),
        march_time(20),
        march_time(20, 18),
        march_time(23),
        march_time(28),
        march_time(32),
    ]
    rows = []
    for run_ts, customer_id in (
        (run_ts, customer_id) for run_ts in run_times for customer_id in range(40)
    ):
        stale_timestamps = [
            None,
            *(ts - timedelta(minutes=20) for ts in run_times if ts < run_ts),
        ]
        colliding_emails = [
            f" C{customer_id + 1}@x.example ",
            "É@x.example",
            "é@x.example",
            "  ",
            *EDGE_CASE_TEXTS[:2],
        ]
        for _ in range(_maybe_edge_case(rng, 1, [0, 0, 2, 3], 0.3)):
            row = (
                _maybe_edge_case(rng, customer_id, [None, -1, 2**63 - 1], 0.05),
                _maybe_edge_case(rng, f"c{customer_id}@x.example", colliding_emails),
                _maybe_edge_case(rng, "Ann", EDGE_CASE_TEXTS),
                _maybe_edge_case(
                    rng,
                    tiers[customer_id % 4],
                    [*tiers, None, "", "Free", "growth "],
                    0.3,
                ),
                _maybe_edge_case(
                    rng, f"2024-0{customer_id % 9 + 1}-11", EDGE_CASE_DATES
                ),
                _maybe_edge_case(
                    rng, run_ts - timedelta(minutes=20), stale_timestamps, 0.3
                ),
                run_ts,
            )
            rows += [row] * _maybe_edge_case(rng, 1, [2])
    return rows + [make_customer_row(None, 25, stamp=None)]


def _generate_landing_rows(rng: random.Random) -> list[tuple]:
    tenants = ["", "Ünï/..=", "acme", "ACME", "007", *(f"t{i}" for i in range(11))]
    rows = make_delivery("stranger", "video", 27, "x", header="anything")
    for index, tenant in enumerate(tenants):
        error_rate = 0 if index < 5 else 0.004 * (index - 4) ** 2
        for feed, day, hour in (
            (f, *t) for f in FEEDS for t in [(30, 5), (30, 9), (32, 5)]
        ):
            for file_index in range(_maybe_edge_case(rng, 1, [0, 2], 0.3)):
                lines = _generate_file_lines(
                    rng, feed, march_time(day, hour), file_index, error_rate
                )
                numbered_lines = list(enumerate(lines, 1))[
                    _maybe_edge_case(rng, 0, [1], error_rate / 3) :
                ]
                rows += [
                    (
                        tenant,
                        feed.name,
                        march_time(day, hour),
                        f"{file_index}.csv",
                        *line,
                    )
                    for line in numbered_lines
                ]
    return rows


def _generate_file_lines(
    rng: random.Random, feed, delivered_at: datetime, file_index: int, error_rate: float
) -> list[str]:
    extra_columns = [
        ["sales_zone"],
        ["Sales_Zone", "tenant"],
        ["a.b c", "", "sales_zone", "reason"],
    ]
    columns = feed.columns + _maybe_edge_case(rng, [], extra_columns, 0.4)
    columns = _maybe_edge_case(rng, columns, [rng.sample(columns, len(columns))], 0.3)
    invalid_headers = [
        columns[1:],
        columns + columns[:1],
        ['"' + columns[0], *columns[1:]],
        [""],
    ]
    quote = _maybe_edge_case(rng, "", ['"'], 0.2)
    lines = [
        ",".join(
            quote + name + quote
            for name in _maybe_edge_case(rng, columns, invalid_headers, error_rate)
        )
    ]
    for row_id in rng.sample(range(6), _maybe_edge_case(rng, 4, [0])):
        if feed is CUSTOMERS:
            timestamp = (
                _maybe_edge_case(rng, delivered_at, [march_time(1)], 0.2).isoformat()
                + "Z"
            )
            values = [
                f"{file_index}{row_id}",
                "a@x.example",
                "Ann",
                "free",
                "2024-05-01",
                timestamp,
            ]
        else:
            amount = rng.choice(["250", "7"] if feed is META else ["2.505", "7"])
            values = [
                f"2025-03-0{row_id // 2 + 1}",
                f"c{file_index}{row_id % 2}",
                "N",
                "90",
                "7",
                amount,
            ]
        fields = dict(zip(feed.columns, values))
        edge_cases = [*EDGE_CASE_FIELDS, "", "", "-5", "2027-01-01", "3000000000"]
        line = ",".join(
            _maybe_edge_case(rng, fields.get(name, "west"), edge_cases, error_rate / 2)
            for name in columns
        )
        lines += _maybe_edge_case(
            rng, [line], [[line, line], ["", line], [line + ","], lines[:1]], error_rate
        )
    return lines
