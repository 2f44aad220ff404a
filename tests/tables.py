"""Small test tables and helpers. All reviews, banks and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import os
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.tables import TABLE_SCHEMAS, table_path

NAN = float("nan")

APPS = [
    (1, "Alder", "example.alder", "Alder Go", "Alder Savings"),
    (2, "Bérgen", "example.bergen", 'Bérgen, "Pay"', None),
    (3, "Cedar", "example.cedar", "Cedar Wallet", "Alder Savings"),
    (4, "Cedar Two", "example.cedar", "Cedar Wallet 2", "Cedar Trust"),
    (5, "Quiet", "example.quiet", "Quiet Mobile", "Quiet Bank"),
]
STORED_BANKS = [
    (1, "Alder Savings", "Alder Go"),
    (2, "Old name", "Old app"),
    (9, "Retired", "Retired app"),
]
THEME_RULES = [
    (
        "Transaction Performance",
        2,
        ["slow", "transfer", "top up", "won't send", "slow", None, ""],
    ),
    (
        "Account Access Issues",
        1,
        ["login", "log in", "pin", "otp", "fingerprint", "Password"],
    ),
    ("Feature Requests", 7, ["add", "please add", "fingerprint", "never said"]),
    ("Unused", 3, []),
]
LEXICON = [
    ("good", 1.9),
    ("bad", -2.5),
    ("slow", -1.9),
    ("amazing", 2.8),
    ("meh", -0.1),
    ("ok", 1.2),
    ("no", -1.2),
    ("average", 0.0),
    (":)", 2.0),
    (":d", 2.3),
    ("süß", 2.0),
]
MODIFIERS = [
    ("very", "boost"),
    ("amazing", "boost"),
    ("so", "boost"),
    ("barely", "dampen"),
    ("not", "negate"),
    ("no", "negate"),
    ("isn't", "negate"),
]
STOP_WORDS = ["the", "is", "a", "but", "not", "isn't", "The"]
WEIGHTS = [("good", 1.1), ("bad", -1.4), ("slow", -1.1), ("ok", 0.2), ("caf", 0.21)]

_WORDS = (
    "good GOOD Good! bad BAD, (bad) slow slow... amazing meh ok ok! no average :) :D SÜSS SÜß very "
    "VERY so barely not isn't but BUT, the is a app app app login otp password shopping transfer "
    "fingerprint please add top up won't send don't café 5 42 ! ?? ??? http://x.example/good www. "
    "xhttpy www.pin.example ሰላም привет 👍 ﬁne Ｔop \"quoted\" back\\slash , ''"
).split()
_SPACES = [" "] * 8 + [
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c",
    "",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\xa0\n",
    "\N{ZERO WIDTH SPACE}",
    "None",
    "null",
    "N/A",
    "#1",
    '"',
    '""',
    "\\",
    "'",
    "good",
    " GOOD\xa0",
    "good",
    "\N{BYTE ORDER MARK}good",
    "👍",
    "the",
    "good slow!",
    "x" * 510 + " good bad",
    "👍" * 507 + " good bad",
    "very good app but slow login. " * 300,
]
_RATINGS = ["1", "2", "3", "4", "5"] * 6 + [
    None,
    "",
    " 5\xa0",
    "4.7",
    "5.0",
    "5.",
    "+2",
    ".3e1",
    "3e0",
    "5.7",
    "0.9",
    "0",
    "-1",
    "3,5",
    "4f",
    "NaN",
    "Infinity",
    "1e400",
    "five",
    "５",
    "0x3",
]
_DATES = [
    None,
    "",
    "soon",
    "2024",
    "2024-1-5",
    "2025-02-29",
    "2024-02-29",
    "0000-00-00",
    "0000-01-01",
    " 2025-01-31\n",
    "2025-03-31T22:15:00-05:00",
    "2025-04-01 00:10:00+05:30",
    "2025-03-01Z",
    "2025-03-01T00:10:00-00:30",
    "2024-12-31T23:59:59.9999999Z",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00",
    "2025-03-01T10:00:60",
    "2025-03-01  10:00:00",
    "2025-03-01T01:00:00+23:00",
    "1500-06-15",
]
_BANKS = (
    ["Alder"] * 8
    + ["Bérgen"] * 4
    + ["Cedar", "Cedar", None, "", "alder", " Alder", "ALL"]
)
_LABELS = ["positive", "negative"] * 5 + [
    "neutral",
    None,
    "",
    "NEGATIVE",
    " negative",
    "x" * 21,
]
_THEMES = [theme for theme, _, _ in THEME_RULES] * 3 + [
    "General Feedback",
    "General Feedback",
    None,
    "",
    " ",
    "\t",
    "Frais €",
    "Fees",
    "Cards",
    "feature requests",
    "👍" * 128,
    "t" * 129,
]
_SOURCES = ["Google Play"] * 6 + [None, "", "  ", "Web form", "s" * 65]
_FILES = [
    ("raw", ""),
    ("raw", "review,rating,date,bank"),
    ("other", "review,rating,date,bank\nx,1,2,3\n"),
    ("clean", "Review,rating, date,bank\nx,1,2,3\n"),
    (
        "raw",
        '\N{BYTE ORDER MARK}\r\n\n"bank",date,"x,\ny",rating,review,review\r\nA,d,z,5,one,two\r\n',
    ),
    (
        "raw",
        'review,rating,date,bank\n"a,""b""\r\n\nc",5,"",None\n\n \n1,2,3,4,\n""\n,,,\nend\\,"\\"',
    ),
    (
        "analysis",
        "review,review_id,review_text,bank,rating,date,compound\nno,7, yes ,A,5,d,0.1\n",
    ),
    (
        "clean",
        'review,rating,date,bank,source\n"'
        + 'long ""text"", ' * 20_000
        + '",5\n5" wide,4\n',
    ),
]


def get_env_folder(env_var: str) -> str:
    if not os.environ.get(env_var):
        pytest.fail(
            f"Set {env_var} to a folder, as the README says under Tests", pytrace=False
        )
    return os.environ[env_var]


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, dtype="string"
) -> list:
    """Evaluate ``expression`` for each value in ``inputs``, exposed as column ``x``."""
    df = make_df(spark, f"x {dtype}", [(value,) for value in inputs])
    return df.select(expression).toArrow()[0].to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_parquet(path: Path, schema: StructType, rows: Iterable) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all query input tables to ``folder``; any missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(folder, name)), schema, tables.get(name, []))
    return str(folder)


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(table_path(folder, name)).to_pylist()


def parse_csv(content: str) -> list[list[str]]:
    csv.field_size_limit(10**7)
    buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(buffer) if record]


def generate_edge_case_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TEXTS)
    words = rng.choices(_WORDS, k=rng.randint(1, 12))
    return "".join(word + rng.choice(_SPACES) for word in words)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables with edge cases in nearly every row, including duplicate rows and keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        return choice([date(2025, 1, 20), date(2025, 6, 20)]) + timedelta(
            rng.randrange(25)
        )

    def random_date_text() -> str | None:
        return choice(_DATES) if rng.random() < 0.25 else str(random_date())

    def random_id(cardinality: int) -> str | None:
        return (
            choice([None, "", "7", "7#"])
            if rng.random() < 0.1
            else f"id{choice(range(cardinality))}"
        )

    def random_rating() -> int | None:
        return choice([1, 1, 2, 3, 4, 5, 5] * 3 + [None, 0, 6, -3, 40])

    def random_annotations() -> tuple:
        return (
            choice(_LABELS),
            choice([None, NAN, 0.5, round(rng.random(), 3)]),
            choice(_THEMES),
        )

    def make_feed_item(item_no: int) -> tuple:
        package = choice(["alder"] * 12 + ["bergen", "cedar", "gone"])
        posted_at = datetime.combine(random_date(), datetime.min.time()) + timedelta(
            hours=choice([0, 23])
        )
        return (
            item_no,
            choice([7] * 9 + [-2]),
            f"example.{package}",
            choice(["NEWEST"] * 4 + ["MOST_RELEVANT"] * 5 + ["RATING"]),
            choice([1, 2, 3]),
            choice(range(200)),
            datetime(2025, 3, 9, choice([1, 2, 3]), 30),
            random_id(2000),
            random_id(50),
            generate_edge_case_text(rng),
            random_rating(),
            choice([posted_at, posted_at, None]),
            random_date_text(),
        )

    row_numbers = [-(2**62), 2**62, *rng.sample(range(-100, 5000), 700)]
    scored_rows = [
        (
            review_id,
            generate_edge_case_text(rng),
            *random_annotations(),
            choice(_BANKS),
            random_rating(),
            random_date_text(),
            choice([None, NAN, 0.05, -0.05, 0.049, 0.8, -0.6]),
        )
        for review_id in rng.sample(range(-20, 900), 600)
    ]
    scored_rows += [(901, None, None, None, None, "Blank", None, None, None)]
    scored_rows += [(902, "ok", "positive", None, None, "Quiet", 5, "2025-01-05", 0.5)]
    stored_rows = [
        (
            choice(range(700, 1100)),
            choice([1, 1, 2, 3, 9, 77, None]),
            generate_edge_case_text(rng),
            random_rating(),
            choice([random_date(), random_date(), None]),
            *random_annotations(),
            choice(_SOURCES),
        )
        for _ in range(300)
    ]
    stored_rows = [row for row in stored_rows if row[0] != 902]
    return {
        "feed_items": [
            make_feed_item(item_no) for item_no in rng.sample(range(9000), 1300)
        ]
        + [(9001, 99, "example.gone", "RATING", 1, 1, datetime(2025, 1, 1))],
        "raw_reviews": [
            (
                row_no,
                generate_edge_case_text(rng),
                choice(_RATINGS),
                random_date_text(),
                choice(_BANKS),
                choice([None, "", "An app"]),
                choice(_SOURCES),
                random_id(2500),
            )
            for row_no in row_numbers
        ],
        "review_files": [(file_id, *file) for file_id, file in enumerate(_FILES)],
        "scored_reviews": scored_rows + rng.choices(scored_rows, k=60),
        "stored_reviews": stored_rows
        + rng.choices(stored_rows, k=20)
        + [(902, 5, "ok", 5, date(2025, 1, 5), "positive", None, None, "Google Play")],
        "stored_banks": STORED_BANKS,
        "bank_apps": APPS,
        "theme_rules": THEME_RULES,
        "lexicon_words": LEXICON,
        "modifier_words": MODIFIERS,
        "stop_words": [(word,) for word in STOP_WORDS],
        "classifier_weights": WEIGHTS,
        "glossary": [
            ("ሰላም", "hello"),
            ("привет", "very good"),
            ("app", "app"),
            ("good", "good"),
        ],
    }
