import random
from itertools import pairwise

from tests.llm.support import reference_components, table
from wickwatch.llm.components import EDGES_SCHEMA, connected_components
from wickwatch.llm.tables import workspace
from wickwatch.session import default_settings
from wickwatch.sources import files


def test_finds_long_path_and_star_components_across_partitions(spark):
    nodes = random.Random(5).sample(range(900), 900)
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], node) for node in nodes[300:700]),
        *zip(nodes[700::2], nodes[701::2]),
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), workspace(spark) as materialize:
        components_df = connected_components(
            table(spark, EDGES_SCHEMA, edges * 2), materialize
        )
        actual = sorted(map(tuple, components_df.collect()))
        temp_files = components_df.inputFiles()
    assert actual == [
        (node, min(component))
        for node, component in enumerate(reference_components(900, edges))
        if node != min(component)
    ]
    assert not any(files.exists(spark, path) for path in temp_files)
