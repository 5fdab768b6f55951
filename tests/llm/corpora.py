"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieout.sources.tables import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()

# Covers nulls in both columns, blank and very long texts, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Twice the SAME row, with Ünïcödé İ and 🙂\x1c\xa0here"),
    (9005, "Twice the SAME row, with Ünïcödé İ and 🙂\x1c\xa0here"),
    (9006, "one id for this text of several words"),
    (9006, "and for quite another one as well"),
    (None, "a text that has no id at all"),
    (None, None),
    (-7, " ".join(f"w{n % 5003}" for n in range(70_000))),
    (9007, "x" * 100_000),
]

# Names that operators use for intermediate columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row key digest keep_id group_size rank slot hash lines blocks bucket root label draw new found"
    " length piece ids fingerprint findings a.b"
).split() + ["odd `name`"]


def generate_random_text(rng: Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random words, each with one to three syllables."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows, n_partitions: int = 2) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
