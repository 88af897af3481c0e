"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gatesift.queries.statements import get_query_sql
from tests.comparison import assert_same_rows, connect_duckdb

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

SYLLABLES = {
    "north": "ka ki ku ta tu sa su nen ran yö ää kk".split(),
    "south": "lo la do da ci mi ño rra bel que os".split(),
    "west": "th wh ing er ed sh ough ly str ck".split(),
}

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    id size digest shingles tokens cell block score predicted good lang_pred rejected words lines stratum kept
    row document epoch shard position draw copies target token_ids decoded matches n_words n_tokens trip root
""".split()


def random_text(rng: random.Random, num_words: int, lang: str = "west") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1, "north")
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in (*CLASHING_NAMES, "a.b c") if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}


def read_stored_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to ``(smallest ID in its component, degree)``."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in ids}


def assert_matches_reference_sql(
    result_df: DataFrame, query: Callable, input_dir: str
) -> None:
    assert_same_rows(
        result_df.toArrow(),
        connect_duckdb(input_dir).sql(get_query_sql(query)).to_arrow_table(),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
