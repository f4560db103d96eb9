"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row digest node key size length count position block source_size target copies owner shared removed
    removed_lines score lang_pred blocks payload uri bucket table kept rank offset n_links component_id draw""".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi nu re sa ti vo ze bu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows covering nulls, empty and very long text, ties, duplicate rows and a duplicate ID."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, "x"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (6, generate_text(rng, 40)),
        (None, generate_text(rng, 30)),
        (None, None),
        (-7, "Ünï cödé  \U0001f600 日本語 ΣΑΣ é it's\x00 12 end"),
        (2**62, "\n".join(generate_text(rng, 20) for _ in range(3000))),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Compare all pairs of rows and return each row's degree and the smallest ID in its connected component."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                for node in (merged := components[i] | components[j]):
                    components[node] = merged
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return list(zip(degrees, min_ids, strict=True))
