"""Input tables covering the edge cases their schemas allow. All names, numbers and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrates.panel import AGE_BANDS
from panelrates.sources import tables

SCHEMAS = {
    "mortality_panel": tables.PANEL_SCHEMA,
    "panel_reports": tables.REPORT_SCHEMA,
    "panel_csv_lines": tables.CSV_LINE_SCHEMA,
    "country_patterns": tables.PATTERN_SCHEMA,
    "reporting_areas": tables.AREA_SCHEMA,
    "listed_rows": tables.LISTED_ROW_SCHEMA,
    "prediction_log": tables.PREDICTION_SCHEMA,
}
PATTERNS = {
    "kelvarr": "Europe",
    "dravon(ia|ic)": "Europe",
    "^(the )?bigland$": "Asia",
    "[žz]emkr[áa]va": "Asia",
    r"^u\.?c\.?o\.?$|cost \$": "Africa",
    "selmath": "Oceania",
    "harnow": "Americas",
    "and harnow": "Americas",
    "quillon": None,
}
COUNTRIES = [
    *["Bigland"] * 8,
    "Kelvarra",
    "KELVARRA",
    "Dravonic Federation",
    "ŽEMKRÁVA",
    "Z\u030cemkra\u0301va",
    "Bigland ",
    "U.C.O.",
    "Selmath, Republic of",
    'Harnow "Free" State',
    "Tolvesk and Harnow",
    "Quillon",
    "\uff21 selmath",
    "\U0001d400 selmath",
    "Selmath " + "very " * 300 + "long",
    "",
]
MALFORMED_LINES = [
    "",
    "   ",
    "Note: figures are provisional",
    "Bigland,1990,male,1,1,100,1000,x,,5,5",
    "Bigland,1990,male,1,1,100,1000,x,,5,5,g,extra",
    '"Bigland,1990,male,1,1,100,1000,x,,5,5,g',
    'Big"land,1990,male,1,1,100,1000,x,,5,5,g',
    '"Bigland" ,1990,male,1,1,100,1000,x,,5,5,g',
    "Bigland,2147483648,male,1,1,100,1000,x,,5,5,g",
    "Bigland,1990,male,1, 1,100,1000,x,,5,5,g",
    "Bigland,1990,male,1,1,9223372036854775808,oops,x,,5,5,g",
    "Bigland,1990,male,1,1.0,100,1000,x,,5,5,g",
    "Bigland,1990,male,1,1,100,1e999,x,,5,5,g",
    "Bigland,1990,male,1,1,100,NaN,x,,5,5,g",
    "Bigland,1990,male,1,1,100,1d,x,,5,5,g",
    'Bigland,1990,male,1,1,100,1000,x,,",",5,g',
    'Bigland,1990,male,1,1,100,1000,x,,5,"1,000",g',
    '"Bigland","+1990","male","1","001","100","1E1","""","NA","1,2,3","",NA',
    "Bigland,1990,male,1,1,100,.5,x,5.,5,5, NA",
    ",,,,,,,,,,,",
]


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _random_observation(rng):
    country = rng.choice(COUNTRIES)
    year = rng.choice([1985, 1990, 1995, 2000, 2015, 2016])
    sex = rng.choice(["female", "male"] * 5 + ["MALE"])
    age = rng.choice([*AGE_BANDS * 3, "1", "6", "7", "unknown", "75+ Years"])
    population = rng.choice(
        [0, 200_000, 400_000, 1_000_000, rng.randrange(300, 60_000_000)]
    )
    base_rate = (
        (1 + len(country) % 7) * (3 if sex == "male" else 1) * (1 + len(age) % 3)
    )
    cases = rng.choice(
        [0, -1]
        + [round(population * base_rate * rng.lognormvariate(0, 0.4) / 1e5)] * 10
    )
    rate = (
        -1.0 if cases < 0 else round(1e5 * cases / population, 1) if population else 0.0
    )
    gdp = rng.choice([700, 700, 700, 70_000, rng.randrange(500, 540)])
    values = (
        country,
        year,
        sex,
        age,
        cases,
        population,
        rate,
        f"{country}{year}",
        0.7,
        gdp * 10**10,
        gdp,
        "Ember",
    )
    area_id = rng.choice([1, rng.randrange(25)])
    return _inject_nulls(
        rng, {"area_id": area_id} | dict(zip(tables.DELIVERY_FIELDS, values))
    )


def _random_timestamp(rng):
    return (
        None
        if rng.random() < 0.1
        else datetime(2018, 3, 10) + timedelta(hours=12 * rng.randrange(6), seconds=-1)
    )


def _inject_duplicates(rng, rows):
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_csv_line(rng):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_NONNUMERIC])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        list(_random_observation(rng).values())[1:]
    )
    return buffer.getvalue()


def generate_edge_case_tables(n=600, seed=7):
    """Generate rows for all seven tables, with ``n`` rows in the panel."""
    rng = random.Random(seed)
    valid_lines = [_random_csv_line(rng) for _ in range(n)]
    files = {
        "large.csv": ["\ufeffa,header", *valid_lines, *valid_lines[:5]],
        "broken, with=odd name.csv": ["", *valid_lines[:1], *MALFORMED_LINES * 2],
        "_header is a row.csv": valid_lines[:1] * 3,
        "header only.csv": ["nothing"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    reports = [
        {"report_id": i, "reported_at": _random_timestamp(rng)}
        | _random_observation(rng)
        for i in range(n)
    ]
    predictions = [
        {"log_id": i, "run_id": rng.randrange(3), "scored_at": _random_timestamp(rng)}
        | _random_observation(rng)
        | _inject_nulls(rng, {"lm": rng.uniform(-1, 4), "rf": rng.choice([0.0, 2.0])})
        for i in range(n)
    ]
    return {
        "mortality_panel": [
            {"row_id": 3 * i - 30} | _random_observation(rng) for i in range(n)
        ],
        "panel_reports": _inject_duplicates(rng, reports),
        "panel_csv_lines": [
            {"line_id": i, "file_name": name, "line_no": line_no, "line_text": text}
            for i, (name, line_no, text) in enumerate(rng.sample(lines, len(lines)))
        ],
        "country_patterns": [
            {
                "pattern_id": i,
                "pattern": pattern,
                "country_name": pattern,
                "continent": continent,
            }
            for i, (pattern, continent) in enumerate(PATTERNS.items())
        ],
        "reporting_areas": [
            {
                "area_id": i,
                "area_name": rng.choice([None, "Twin"]),
                "remarks": rng.choice([None, "x" * 10_000]),
            }
            for i in range(1, 30, 2)
        ],
        "listed_rows": [
            {"row_id": rng.choice([None, 0, rng.randrange(4 * n)])} for _ in range(n)
        ],
        "prediction_log": _inject_duplicates(rng, predictions),
    }


def write_tables(folder, rows_by_table):
    """Write all seven tables as Parquet, leaving those without rows empty, and return the directory path."""
    for table_name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(table_name, []),
            to_arrow_schema(StructType.fromDDL(schema)),
        )
        pq.write_table(table, f"{folder}/{table_name}.parquet")
    return str(folder)
