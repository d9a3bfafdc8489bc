"""Tests for joining graph algorithm results back to tables."""

import re

from crivo.operators.lineage import table_clusters
from crivo.runtime.frames import local_frame
from tests.helpers import get_executed_plan, collect_tuples


def test_clusters_are_joined_to_tables_without_broadcast(spark):
    rows = [
        ("loja", "item", True, "PEDIDO"),
        ("loja", "PEDIDO", False, None),
        ("loja", "LOG", False, None),
    ]
    schema = (
        "schema_name string, table_name string, is_fk boolean, referenced_table string"
    )
    clusters_df = table_clusters(local_frame(spark, rows, schema))
    assert collect_tuples(clusters_df.drop("schema_name")) == [
        ("ITEM", "ITEM", 2),
        ("LOG", "LOG", 1),
        ("PEDIDO", "ITEM", 2),
    ]
    assert not re.search(
        r"BroadcastHashJoin \[[^]]*node#", get_executed_plan(clusters_df)
    )
