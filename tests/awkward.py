"""Small synthetic input tables that cover edge cases."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelworks.functions.direction import LABELS
from panelworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

YEARS = range(2006, 2022)
HOT_AREA = "XH"

# Area codes that a naive CSV round trip, trimming or case folding would corrupt.
EDGE_CASE_AREAS = [
    "it",
    "IT ",
    " IT",
    'A"B',
    "C,D",
    "E\nF",
    "G\\",
    "",
    "Ωx",
    "😀",
    "ｚ",
    "*",
    "#1",
]
REGULAR_AREAS = ["IT", "DE", "RO"] + [
    f"Q{letter}{n:02d}" for letter in "ABC" for n in range(9)
]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

HEADER = "DATAFLOW,LAST UPDATE,freq,indic_bt,cpa2_1,s_adj,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG"


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "observations": _generate_observations(rng),
        "memberships": _build_memberships(),
        "country_codes": [
            ("IT", "ITA", "south"),
            ("DE", "DEU", "alone"),
            ("QA", "QAA", "south"),
            ("QB", "QBB", "north"),
            ("QC", "QCC", None),
            ("TW", "TWI", "north"),
        ],
        "extract_lines": _generate_extract_lines(rng),
        "revisions": _generate_revisions(rng),
        "cost_backtests": _generate_cost_backtests(rng),
        "direction_backtests": _generate_direction_backtests(rng),
    }


def _build_memberships() -> list[tuple]:
    # These areas have no observations of their own, so they end up with identical series.
    unobserved_areas = [f"TW{n}" for n in range(6)]
    narrow = ["IT", "RO", "FR", "QA00", "QA01", HOT_AREA, *unobserved_areas]
    wide = [*narrow, "QB00", "NARROW", "WIDE", 'A"B']
    rows = [("NARROW", geo, 1) for geo in narrow] + [("WIDE", geo, 2) for geo in wide]
    return (
        rows
        + rows[:3]
        + [("SILENT", "QC00", 3), ("SILENT", "ONE", 3), ("SILENT", "FLAT", 3)]
    )


def _generate_observations(rng: random.Random) -> list[tuple]:
    records = []
    for index, geo in enumerate([*REGULAR_AREAS, *EDGE_CASE_AREAS, "NARROW", "WIDE"]):
        mean = value = 7 * (index % 3)
        for year in YEARS:
            value = mean + 0.6 * (value - mean) + rng.gauss(0, 1)
            value = round(value, rng.choice([1, 1, 2]))
            edge_value = rng.choice(
                [*NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, 0.25, 0.35, 80.0, -60.0]
            )
            for _ in range(rng.choices([0, 1, 2], [2, 17, 1])[0]):
                obs_value = edge_value if rng.random() < 0.08 else value
                records.append(("COST", "P", "PCH_SM", geo, year, obs_value))
    for geo, values in {
        "ZEROS": [2, 0, 0, 0, 0, 0, 0, -2, 1, 1.15, 0, 3, 2, 2.3, 2.76, 0],
        "FLAT": [1.1] * 6,
        "ONE": [4.2],
        "BLANK": [None] * 5,
    }.items():
        records += [
            ("COST", "P", "PCH_SM", geo, *entry) for entry in zip(YEARS, values)
        ]
    for product in range(22):
        for year in YEARS:
            value = (
                0.0 if year in (2010, 2011, 2012, 2013) else round(rng.gauss(2, 3), 2)
            )
            records.append(("COST", f"P{product}", "PCH_SM", HOT_AREA, year, value))
    for unit in ("I15", "I21", "PCH_PRE", "pch_sm", None):
        records += [("COST", "P", unit, "QA02", year, 9.5) for year in (2008, 2019)]
    records += [
        ("PRC", "P", "PCH_SM", "IT", 2010, 3.0),
        (None, "P", "PCH_SM", "IT", 2010, 3.0),
        ("COST", None, "PCH_SM", "IT", 2010, 0.5),
        ("COST", "P", "PCH_SM", None, 2010, 3.0),
        ("COST", "P", "PCH_SM", "IT", None, 3.0),
        ("COST", "P", "PCH_SM", "FR", 2010 - 64, 7.0),
    ]
    row_ids = rng.sample(range(-500, 10_000), len(records))
    updates = [rng.choice(["2025", "", None]) for _ in records]
    return [
        (row_id, "FLOW", update, "A", indicator, product, "NSA", *rest, None, None)
        for row_id, update, (indicator, product, *rest) in zip(
            row_ids, updates, records
        )
    ]


def _generate_extract_lines(rng: random.Random) -> list[tuple]:
    def make_line(geo="QA00", period="2010", value="1.5", flag=""):
        return f"FLOW,2025,A,COST,P,NSA,PCH_SM,{geo},{period},{value},{flag}"

    # Mix deliberately malformed lines with valid ones.
    values = [":", "NaN", "nan", "1e2", "1E-2", "+.5", "5."]
    values += ["1e999", " 1", '"1,5"', "1d", "٣", "-", '""']
    periods = ["2010-Q1", "201", "02010", "", "２０１０", '"2011"', "2010 "]
    flags = ['"a,""b"""', '"open', 'in"side', '"a"b', '""""', "x,y", "\r"]
    flags += ['"' + 'ab""' * 20_000 + '"']
    standard_file = [
        HEADER,
        *[
            make_line(geo, year, round(rng.gauss(3, 2), 1))
            for geo in ("IT", "WIDE")
            for year in YEARS
        ],
        *[make_line(value=value) for value in values],
        *[make_line(period=period) for period in periods],
        *[make_line(flag=flag) + "\r" for flag in flags],
        *(
            "",
            "\r",
            "\ufeff",
            " ",
            HEADER,
            "\ufeff" + make_line(),
            "," * 30_000,
            make_line(),
            make_line(),
        ),
    ]
    reordered_file = ['\ufeffGeo,"time period",OBS_VALUE,geo,INDIC_BT,extra\r']
    reordered_file += [f"IT,{year},{year % 7},ignored,COST,x\r" for year in YEARS]
    files = [standard_file, reordered_file, [HEADER], ['"broken,header', "a,b"]]
    rows = [
        (file_id, *entry)
        for file_id, x in enumerate(files)
        for entry in enumerate(x, 1)
    ]
    # File 9 is missing line 1, and file 10 has three records for line 1.
    rows += [(9, 2, make_line()), (9, 3, "")]
    rows += [
        (10, 1, HEADER),
        (10, 1, HEADER),
        (10, 1, "other,header"),
        (10, 2, make_line()),
    ]
    return [(line_id, *entry) for line_id, entry in enumerate(rows, 1)]


def _generate_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for revision_id in rng.sample(range(1000), 400):
        published_at = datetime(2025, 4, 1, 23) + timedelta(days=12 * rng.randrange(30))
        received_at = published_at + timedelta(
            hours=rng.choice([0, 1, 24, 24.001, 2000])
        )
        geo = rng.choice(["IT", "QA00", "NARROW", "WIDE", "TW0", "NEW", None])
        year = rng.choice(YEARS)
        key = (HOT_AREA, 2020) if rng.random() < 0.35 else (geo, year)
        action = rng.choices(["set", "withdraw", "SET", None], [12, 6, 1, 1])[0]
        is_edge_case = rng.random() < 0.1
        value = (
            rng.choice(NULL_AND_NON_FINITE_VALUES)
            if is_edge_case
            else round(rng.gauss(2, 2), 1)
        )
        timestamps = (None if rng.random() < 0.03 else published_at), received_at
        flag = rng.choice(["p", None])
        rows.append(
            (
                revision_id,
                *timestamps,
                action,
                "COST",
                "P",
                "PCH_SM",
                *key,
                value,
                flag,
                None,
            )
        )
    return rows + rng.sample(rows, 30)


def _runs(rng: random.Random) -> list[tuple]:
    sizes = {("big", 0): 300} | {
        (model, i): 25 for model in ("big", "Small") for i in (1, 2, 3)
    }
    geos = ["IT", "it", HOT_AREA, None]
    years = [2017, 2018, 2021, None]
    return [
        (case_id, *run, rng.choice(geos), rng.choice(years))
        for run, size in sizes.items()
        for case_id in range(size)
    ]


def _generate_cost_backtests(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice(NULL_AND_NON_FINITE_VALUES) if rng.random() < 0.05 else value

    rows = [
        (
            *run,
            maybe_corrupt(1.5),
            maybe_corrupt(run[0] % 7),
            maybe_corrupt(round(run[0] % 7 + rng.gauss(0, 1) ** 3, 1)),
        )
        for run in _runs(rng)
    ]
    rows += [
        (case, model, 9, "IT", 2017, 0.1, 0.1, 0.3)
        for model in "ba"
        for case in range(3)
    ]
    rows += [(1, "single", 4, "IT", 2017, 1.0, 2.0, 3.0)]
    rows += [(1, "unusable", 1, "IT", 2017, None, 2.0, None)]
    return rows + rows[::40]


def _generate_direction_backtests(rng: random.Random) -> list[tuple]:
    predicted_labels = [*LABELS, "Stabile", "*", None]
    rows = []
    for run in _runs(rng):
        actual = rng.choices([LABELS[run[0] % 3], None], [19, 1])
        rows.append((*run, *actual, *rng.choices(predicted_labels, [8, 0, 8, 1, 1, 1])))
    rows += [(1, model, 9, "IT", 2017, "stabile", "stabile") for model in ("b", "a")]
    return rows + rows[::40]
