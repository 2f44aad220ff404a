"""Small test corpora. All text, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import get_env_folder, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_TEXT_FRAGMENTS = [
    *"aabeilnostAZ019.,!'-<>|#",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    "\x0b",
    "\0",
    "\x1f",
    "\x85",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{LINE SEPARATOR}",
    "'s",
    "'ll",
    " the",
    "ing",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "à",
    "ß",
    "İ",
    "Σ",
    "²",
    "ﬁ",
    "Жук",
    "中文",
    "ሰላም",
    "👍",
    "▁",
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "</w>",
]
# Names that collide with the operators' internal and output columns.
_CLASHING_NAMES = (
    "row content stratum severity kept score fingerprint group size first_id component_id ids "
    "piece start length offset sequence_id n_tokens count word shard quality features tags vector "
    "digest node n_links tile bucket origin part"
).split()


def tokenizer_file(name: str) -> str:
    return f"{get_env_folder('TOKENIZER_DIR')}/{name}"


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "ves", "na", "dor", "pe", "sul"]

    def make_word() -> str:
        digits = str(int(3000 ** rng.random()))
        return "".join(syllables[int(digit)] for digit in digits)

    return "".join(
        make_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, duplicate, very long and mixed-script texts."""
    long_texts = [
        generate_prose(random.Random(1), 30_000),
        "x" * 5_000,
        " " * 3_000 + "a",
        "ab " * 4_000,
    ]
    return [
        None,
        "",
        " ",
        "\n\t",
        "one",
        "one",
        "One TWO",
        *long_texts,
        *generate_fuzz_texts(60),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with IDs from 0, null metadata and extra columns with colliding names."""
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in [*_CLASHING_NAMES, "a.b c"]})
