"""Small test corpora. All text, personal data and credentials here are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ta ri mon el sa vin ko pel dra un is be lo fa nu".split()

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """kept score text_hash row_no n_rows digest keep_id shard slot size spans start end kind document redacted
    row node label content ids length host wrapper features value toxic fold script _salt group""".split()


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with null ``lang``, ``source`` and ``n_chars``, plus conflicting columns."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    null_columns = {
        name: F.lit(None).cast(type_) for name, type_ in metadata_types.items()
    }
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).withColumns(null_columns)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def vocabulary(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (-4, "a row that comes twice"),
    (-4, "a row that comes twice"),
    (-5, "one id"),
    (-5, "for two different texts"),
    (-6, "  it's  they'll\n\n we've'd \u00a0x\u2003 \u3000y\u0085 z \x1c"),
    (-8, "1,5e3 … \U0001f600\u0301 ▁marker <|endoftext|> \x00 "),
    (-7, "Привет мир, 你好世界。 مرحبا \ue000"),
    (2**62, " ".join(generate_words("long", 120_000))),
    (-(2**62), "x" * 30_000),
]
