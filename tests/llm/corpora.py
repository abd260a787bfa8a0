"""Small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadlens.statements import load_statement
from tests.building import make_df

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh ly".split(),
    "de": "sch ein ung ü ch ge keit tz ver ö ß lich".split(),
    "ru": "пр ив ет ст ов ой ка ни что ше ль ю".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  It's a   TEST.\n\n\nOf, blanks   　and\x85marks é ́ ΟΔΟΣ \x00 \x1c 😀 漢字 ",
    "a <|endoftext|>  b\n <|startoftext|><|endoftext|>.",
    "12345 67.89,0 ?!",
    "z" * 3000,
]

# All column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id low node count weight leader block bucket buckets fingerprint key row size copies copy "
    "target name first rule list_name blocked part vector list segment group score lang_pred "
    "secrets redacted kept component_id n_words ids start _lane _slice"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id bigint, text string").repartition(3)
    )


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    data = [
        (vec_id, None if vector is None else list(vector), label)
        for vec_id, vector, label in rows
    ]
    df = make_df(spark, data, "vec_id bigint, embedding array<double>, label int")
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    labels = {node: node for node in ids}
    for left, right in combinations(ids, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            new_label, old_label = sorted((labels[left], labels[right]))
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return labels


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
    return connection.sql(load_statement(name)).to_arrow_table()
