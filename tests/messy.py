"""Generate small synthetic input tables with deliberately dirty data.

Values are sampled from short lists to produce duplicate keys and timestamp ties, and to cover
every boundary condition.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from stockmart import schemas
from stockmart.plans import sql
from tests.support import at, file_time, land, records, run_sql, write_inputs

ONE_MICROSECOND = timedelta(microseconds=1)
CENTERS = ["7", "0007", "7", "12345", "1234", "", None, " 7", "é😀"]
ITEMS = ["A", "A", "A", "B", "a", "00123", "000", "", None, " ", "￿", "😀"]
STATUSES = (
    ["Active"] * 5
    + ["Reserve"] * 3
    + ["On Way"] * 2
    + ["Problem", "active", "0", "", None]
)
PRIORITIES = [
    ("Active", 4),
    ("Reserve", 3),
    ("Reserve", 1),
    ("0", 0),
    ("", None),
    (None, 9),
]
TEXTS = [None, "", "x", "x", "y", "~|*", "line\nbreak 'quoted'", "ü" * 300]
QUANTITIES = [None, -3, 0, 0, 1, 3, 12, 23, 3_200_000_000]
SIZES = [None, 0.0, 1.5, 1.5, 12.5, 2.0, 0.0005, 1e7, -2.0, float("nan"), float("inf")]
TIMES = [
    *(
        at("2024-01-10 10:00") + timedelta(minutes=minutes)
        for minutes in (0, 1, 2, 9, 30, 60, 91)
    ),
    *(file_time(5) - timedelta(hours=hours) for hours in (0, 1, 24, 168)),
    at("2024-01-10 11:30") + ONE_MICROSECOND,
    at("2024-01-14 23:59:59.999999"),
    at("2024-01-15 12:00:00.12"),
    at("2024-03-10 02:30"),
    at("2024-03-02 23:00"),
    at("2023-11-03 00:00"),
    at("2017-01-01"),
    at("2017-01-01") - ONE_MICROSECOND,
    datetime.min,
    None,
]
DATES = ["20230301"] * 2 + [
    "20240110",
    "20170101",
    "20161231",
    "00010101",
    "00000000",
    "",
    None,
]
BAD_DATES = [
    "20230230",
    " 20230101 ",
    "2023011",
    "00000101",
    "20230301\n",
    "２０２３０３０１",
]
DECIMALS = [
    None,
    *map(Decimal, ["0", "2.5", "-2.5", "2.499", "12", "0.001", "12345678.125"]),
]

# Files 1 to 4 are recorded as loaded, except for one that was skipped; 5 to 8 are pending.
LAST_BATCH = 8
SECOND_FILE_OFFSET = timedelta(minutes=30)


def write_messy_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    data_dir = write_inputs(
        output_dir,
        raw_stock=feed(rng),
        legacy_stock=_generate_legacy_rows(rng),
        dim_site=_versions(rng, ["0007", "0007", "1234", "Not Applicable", None], 9),
        dim_item=_versions(rng, ["A", "A", "B", "00123", "😀", None], 16),
        dim_calendar=enumerate(
            sorted({time.date() for time in TIMES[:14] + [datetime.min]})
        ),
        dim_time=enumerate(
            sorted({f"{time:%I:%M:%S %p}" for time in TIMES[1:-1]})
            + ["10:00:00 am", "13:00:00 PM"]
        ),
        stock_status=PRIORITIES,
        process_tracker=ledger(rng),
        process_dependencies=[
            ("fact_stock", "raw_stock,dim_site"),
            ("fact_stock", "zzz"),
            ("cold", "raw_stock"),
            ("spaced", " raw_stock"),
            ("other", "fact_stock,,cold,"),
            ("other", "fact_stock,,cold,"),
            ("top", "other,raw_stock"),
            ("empty", ""),
            ("listless", None),
            ("self", "self"),
            ("ping", "pong"),
            ("pong", "ping,top"),
            ("behind", "ping"),
        ],
        daily_tracker=[
            (
                rng.choice(["supply", "supply", "Supply"]),
                rng.choice(["fact_stock", "other"]),
                date(2024, 1, 20) + timedelta(days=rng.randrange(20)),
                rng.choice([None, 0, 49, 50, 100, 100, 200, 201]),
            )
            for _ in range(90)
        ],
    )
    land(output_dir, "fact_stock", _fact(rng, data_dir))
    return data_dir


def feed(rng: random.Random, num_rows: int = 700) -> list[dict]:
    """Generate feed rows, many of them redelivered unchanged or with one value modified."""
    choices = {
        "dc_identifier": CENTERS,
        "idx": [1, 1, 2, -1, None],
        "sku": ITEMS,
        "status": STATUSES,
        "parenttype": ["PL", "RC", "RC", "TT", "pl", None],
        "asn": [None, "", *(f"N{number}" for number in range(150))],
        "dq_validation_flag": ["Yes"] * 12 + ["Warn", "No", "yes", "Yes ", None],
        "ingest_date": [None, file_time(9), file_time(10)],
    }
    rows: list[dict] = []
    while len(rows) < num_rows:
        row = _generate_random_row(rng, schemas.FEED, choices)
        if rows and rng.random() < 0.5:
            changed_col = rng.choice(
                [None, None, "qty", "status", "updatetime", *schemas.FEED.names]
            )
            row = {
                **rng.choice(rows),
                **({changed_col: row[changed_col]} if changed_col else {}),
            }
            if rng.random() < 0.4:
                row["qty"], row["origqty"] = rng.choice([(1, 23), (12, 3)])
        batch_id = rng.randint(1, LAST_BATCH)
        offset = rng.choice(
            [timedelta()] * 8 + [SECOND_FILE_OFFSET, timedelta(seconds=1)]
        )
        row["batch_id"] = rng.choice([batch_id] * 30 + [None])
        row["source_filedate"] = rng.choice(
            [file_time(batch_id) + offset] * 30 + [None]
        )
        rows.append(row)
        if rng.random() < 0.2:
            corrected_col = rng.choice(
                ["status", "status", "qty", *schemas.FEED.names[:25]]
            )
            rows.append(
                {
                    **row,
                    corrected_col: _generate_random_row(rng, schemas.FEED, choices)[
                        corrected_col
                    ],
                }
            )
    return rows


def ledger(rng: random.Random) -> list[tuple]:
    files = [(batch_id, file_time(batch_id)) for batch_id in range(1, LAST_BATCH + 2)]
    files += [
        (batch_id, file_time(batch_id) + SECOND_FILE_OFFSET) for batch_id in (3, 4, 6)
    ]
    entries = [("raw_stock", *file) for file in files * 2]
    entries += [
        ("fact_stock", *file) for file in (files[0], files[2], files[3], files[-2])
    ]
    entries += [("other", *rng.choice(files[:3])) for _ in range(12)]
    end_times = [
        None,
        *(file_time(1) + timedelta(seconds=s) for s in (-1, 0, 1.5, 3600, 3600.000001)),
    ]
    return [
        (
            process,
            time,
            batch_id,
            None,
            rng.choice([file_time(1)] * 5 + [None]),
            rng.choice(end_times),
        )
        for process, batch_id, time in entries
    ]


def _generate_legacy_rows(rng: random.Random) -> list[dict]:
    """Generate a loadable legacy extract; only filtered-out or superseded rows are malformed."""
    choices = {
        "zdc_id": CENTERS,
        "zidx": ["1", "001", "+2", "-1", None],
        "zsku": ITEMS,
        "zstatus": STATUSES,
        "zflags": [None, "007", "-1"],
        "zlaspitime": DATES,
        "zexpdat": DATES,
        "zupdtime": DATES * 2 + BAD_DATES,
        "ingest_date": [None, file_time(1), file_time(2)],
    }
    rows = [_generate_random_row(rng, schemas.LEGACY, choices) for _ in range(400)]
    bad_numbers = ["", "12.0", " 1", "1\n", "9223372036854775808", "١"]
    superseded_rows = [
        {
            **row,
            "zupdtime": "20200101",
            "zflags": rng.choice(bad_numbers),
            "zexpdat": bad_date,
        }
        for row, bad_date in zip(
            (row for row in rows if row["zupdtime"] == "20230301"), BAD_DATES
        )
    ]
    dropped_rows = [
        {**rows[0], "zstatus": "unlisted", "zidx": number} for number in bad_numbers
    ]
    return rows + rows[:20] + superseded_rows + dropped_rows


def _versions(rng: random.Random, natural_keys: list, num_periods: int) -> list[tuple]:
    bounds = sorted(
        time + offset
        for time in TIMES[:14]
        for offset in (timedelta(), ONE_MICROSECOND, 2 * ONE_MICROSECOND)
    )
    periods = [sorted(rng.choices(bounds, k=2)) for _ in range(num_periods)]
    periods += [
        (bounds[5], None),
        (bounds[9], bounds[2]),
        (at("2000-01-01"), bounds[0]),
    ]
    periods += [(bounds[-1], at("2199-12-31"))]
    return [
        (surrogate_key, rng.choice(natural_keys), *period)
        for surrogate_key, period in enumerate(periods)
    ]


def _fact(rng: random.Random, data_dir: str) -> list[dict]:
    """Sample fact rows derived from the feed, then backdate, modify and duplicate some."""
    fact_query = sql.fact_rows(f"SELECT {sql.FEED_AS_FACT} FROM accepted")
    candidate_rows = records(
        run_sql(data_dir, f"WITH {sql.ACCEPTED_CTE} {fact_query} ORDER BY ALL")
    )
    rows = rng.sample(candidate_rows, 250)
    created_dates = [
        at("2016-02-01 23:59"),
        at("2016-02-02"),
        at("2024-01-08"),
        *TIMES[10:15],
    ]
    for row in rows:
        row["source_created_date"] = rng.choice(created_dates)
        row["pz_created_date"] = row["pz_updated_date"] = rng.choice(TIMES[:3])
        row["batch_id"], row["source_system_name"], row["pz_created_by"] = (
            0,
            "OLD",
            "earlier",
        )
        if rng.random() < 0.4:
            changed_col = rng.choice(
                [*schemas.TRACKED_COLUMNS[1:], "updated_datetime", "last_pick_time_sk"]
            )
            row[changed_col] = _generate_random_row(rng, schemas.PUBLISHED_FACT, {})[
                changed_col
            ]
    return rows + rows[:15]


def _generate_random_row(rng: random.Random, schema, choices: dict[str, list]) -> dict:
    values_by_type = {
        schemas.STRING: TEXTS,
        schemas.BIGINT: QUANTITIES,
        schemas.DOUBLE: SIZES,
        schemas.DECIMAL: DECIMALS,
        schemas.TIME: TIMES,
    }
    return {
        f.name: rng.choice(choices.get(f.name) or values_by_type[f.dataType])
        for f in schema
    }
