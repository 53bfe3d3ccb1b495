"""Small synthetic corpora for the tests."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_small_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a",
    "two words",
    "trailing  ",
    "  Leading and   inner\t\tblanks \n\n end.\r\n",
    "It's we'll DON'T, x.y,z... 3.14, a,'s",
    "no break    thin space 　wide \x85next \x1cseparator \x00nul",
    "ΟΔΟΣ İstanbul Straße é ́ ﬁn 漢字かな 🙂🙂",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x0A> ▁mark ▁ ▁▁x",
    " " * 45 + "indent" + "=" * 70,
)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "record row id member first copies count doc start spans cut size pattern draw number uses "
    "lot island bucket found pieces links vector label language term shard batch origin"
).split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "th er an in re on at en ou st"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", ".", ".\n"]) for word in words
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a sentinel column for each name in ``COLLIDING_COLUMN_NAMES`` not already present."""
    return df.withColumns(
        {n: F.lit("mine") for n in COLLIDING_COLUMN_NAMES if n not in df.columns}
    )


def assert_colliding_columns_preserved(result_df: DataFrame, *excluded: str) -> None:
    """Assert that the columns added by ``with_colliding_columns`` are unchanged."""
    names = [name for name in COLLIDING_COLUMN_NAMES if name not in excluded]
    assert set(result_df.select(*names).collect()) == {("mine",) * len(names)}


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with colliding columns added."""
    return with_colliding_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Enumerate the texts and edge cases, then add a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text that has no id"),
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[Hashable]:
    """Return the minimum id in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    ids_per_node = (
        [ids[i] for i in component if ids[i] is not None] for component in components
    )
    return [min(member_ids, default=None) for member_ids in ids_per_node]
