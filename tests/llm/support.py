"""DataFrame helpers and shared brute-force reference implementations for the corpus operator tests.

All text generated by the tests in this directory is synthetic.
"""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row count size node digest start end score keep matches weight part host path shard copies".split()


def table(spark, schema, rows, clashing=False):
    """Create a DataFrame from rows. If `clashing` is set, add columns that collide with the operators' internal names."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    df = spark.createDataFrame(arrow_table, spark_schema)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def read_parquet_rows(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def row_multiset(rows):
    return Counter(map(tuple, rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def reference_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_component_ids(ids, edges):
    return [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in reference_components(len(ids), edges)
    ]


def reference_jaccard_clusters(rows, shingle_size=5, threshold_percent=75):
    """Return (doc_id, n_shingles, component_id) per row by comparing every pair of documents that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = split_on_whitespace((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingle_sets), min_component_ids(ids, edges)))
