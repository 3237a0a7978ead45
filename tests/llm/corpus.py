"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key row carried text_hash doc score spans words lines fingerprint kept token_ids n_words tie start "
    "predicted quality rate number part digest position conversation language item_id"
).split()


def generate_text(
    n_words: int, seed: int, syllables: str = "ka lo mi ne ru sa te vi do pa"
) -> str:
    """Generate sentences of synthetic words that vary with the seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (101, None),
        (102, ""),
        (103, " \n\t "),
        (104, generate_text(40_000, 104)),
        (105, "x" * 30_000),
        (106, "Ünïcödé 漢字 🙂 text " * 12),
        (107, generate_text(80, 107)),
        (107, generate_text(80, 107)),
        (108, generate_text(70, 108)),
        (108, generate_text(70, 109)),
        (None, generate_text(60, 110)),
        (None, None),
    ]
