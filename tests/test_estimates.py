"""Tests that approximations and model predictions stay within their stated error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from crivo.operators.conformity import random_sample
from crivo.operators.learning import learn_column_prefixes, learn_semantic_tags
from crivo.operators.redundancy import frequent_values
from crivo.queries import samples, sql, stored_tables
from crivo.runtime.frames import local_frame
from crivo.sources.samples import FETCHED_ROWS_SCHEMA, FetchedRows
from crivo.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    make_catalog,
    connect_duckdb,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_folder, data_dir):
    return odd_folder if request.param == "odd" else str(data_dir / request.param)


def index_by_key(rows, *key_columns):
    return {tuple(row[name] for name in key_columns): row for row in rows}


def run_reference_query(folder, query, *key_columns):
    return index_by_key(
        fetch_sql_rows(connect_duckdb(folder), sql.with_dependencies(query)),
        *key_columns,
    )


def test_approx_profile_is_within_error_bounds(spark, folder):
    exact = run_reference_query(
        folder, "SELECT * FROM profile_tables", "table_name", "column_name"
    )
    estimated = index_by_key(
        collect_dicts(stored_tables.approx_profile(spark, folder)),
        "table_name",
        "column_name",
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert (row["num_rows"], row["num_nulls"]) == (
            exact[key]["num_rows"],
            exact[key]["num_nulls"],
        )
        assert row["approx_distinct"] == pytest.approx(
            exact[key]["num_distinct"], rel=0.05, abs=2
        )
        assert row["approx_distinct"] <= row["num_rows"] - row["num_nulls"]


def test_frequent_values_are_within_error_bounds(spark, folder):
    key_columns = ("table_name", "column_name", "value")
    counts_query = """SELECT table_name, column_name, value, count(*) AS n, sum(n) OVER (PARTITION BY column_name) AS total
        FROM descriptive_cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value"""
    exact = run_reference_query(folder, counts_query, *key_columns)
    estimated = index_by_key(
        collect_dicts(stored_tables.approx_frequent_values(spark, folder)), *key_columns
    )
    assert {
        key for key, row in exact.items() if row["n"] >= 0.01 * row["total"]
    } <= estimated.keys()
    for key, row in estimated.items():
        assert row["evaluated_rows"] == exact[key]["total"] <= 200 * exact[key]["n"]
        assert (
            abs(row["approx_occurrences"] - exact[key]["n"])
            <= 0.0025 * row["evaluated_rows"]
        )


def test_frequent_values_at_threshold_boundaries(spark):
    text_sql = "CASE WHEN id % 1000 < 10 THEN 'frequent' WHEN id % 10000 > 9950 THEN 'rare' ELSE string(id) END AS text"
    tables = {
        "t": spark.range(0, 300_000, 1, 6).selectExpr(text_sql, "string(NULL) AS empty")
    }
    ((value, occurrences),) = collect_tuples(
        frequent_values(tables), "value", "approx_occurrences"
    )
    assert value == "frequent" and abs(occurrences - 3000) <= 750


def test_sampled_conformity_is_within_error_bounds(spark, folder):
    query = "SELECT * FROM stored_conformity WHERE semantic_tag != 'NUMERIC_CNPJ' AND table_name != 'municipio'"
    exact = run_reference_query(folder, query, "table_name", "column_name")
    sampled = index_by_key(
        collect_dicts(stored_tables.sampled_conformity(spark, folder)),
        "table_name",
        "column_name",
    )
    assert sampled.keys() == exact.keys()
    for key, row in sampled.items():
        ((row_count,),) = (
            connect_duckdb(folder).execute(f"SELECT count(*) FROM {key[0]}").fetchall()
        )
        assert row["sampled_rows"] == min(row_count, 1000)
        assert abs(row["score"] - exact[key]["score"]) <= (
            250 / math.sqrt(row["evaluated_rows"]) if row_count > 1000 else 0
        )


def test_random_sample_is_reproducible_and_unbiased_by_duplicates_or_position(spark):
    df = spark.range(0, 90_000, 1, 7).selectExpr("if(id < 30000, 0, id) AS id")
    sample, same_seed_sample, other_seed_sample = (
        collect_tuples(random_sample(df, 900, seed)) for seed in (1, 1, 50)
    )
    assert sample == same_seed_sample != other_seed_sample and len(sample) == 900
    for bucket in range(3):
        assert 240 < sum(value // 30_000 == bucket for (value,) in sample) < 360


def test_tags_are_learned_from_values(spark, data_dir):
    result = learn_semantic_tags(
        FetchedRows(Warehouse(spark, str(data_dir / "sf0.01")).table("sample_rows"))
    )
    held_out = [row for row in collect_dicts(result.predictions) if row["held_out"]]
    correct_count = sum(row["predicted_tag"] == row["name_tag"] for row in held_out)
    assert len(held_out) >= 200 and result.accuracy == pytest.approx(
        correct_count / len(held_out)
    )
    assert result.accuracy >= 0.9 and correct_count > sum(
        row["name_tag"] == "NONE" for row in held_out
    )


def test_tag_model_uses_rare_value_patterns(spark):
    def build_column_rows(owner, name, suffix):
        texts = [f"{'-' * size}x" for size in range(1, 11)] * 3 + [
            f"{'.' * size}{suffix}" for size in range(20)
        ]
        return [
            (owner, "T", None, [{"column_name": name, "cell_text": text}])
            for text in texts
        ]

    column_specs = [("DSC_EMAIL", "@"), ("TXT_NOTA", "7")]
    records = [
        record
        for i in range(6)
        for record in build_column_rows(f"O{i}", *column_specs[i % 2])
    ]
    rows = [(i * 5 + (record[0] > "O1"), *record) for i, record in enumerate(records)]
    result = learn_semantic_tags(
        FetchedRows(local_frame(spark, rows, FETCHED_ROWS_SCHEMA))
    )
    assert (result.held_out, result.accuracy) == (2, 1.0)


def test_predicts_tag_for_every_populated_column(spark, odd_folder, tmp_path):
    query = """SELECT DISTINCT scope AS owner, table_key AS table_name, column_key AS column_name, held_out
        FROM fetched_cells
        JOIN (SELECT scope, table_key, min(row_seq) % 5 = 0 AS held_out FROM fetched_rows GROUP BY ALL)
        USING (scope, table_key) WHERE value IS NOT NULL"""
    predictions_df = samples.learned_semantic_tags(spark, odd_folder, str(tmp_path))
    metrics_df = predictions_df.filter("held_out").selectExpr(
        "count(*)", "avg(int(name_tag = predicted_tag))"
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/held_out_accuracy"), "held_out", "accuracy"
    ) == collect_tuples(metrics_df)
    valid_df = predictions_df.filter(
        "predicted_tag IS NOT NULL AND confidence BETWEEN 0 AND 1"
    )
    expected = fetch_sql_rows(connect_duckdb(odd_folder), sql.with_dependencies(query))
    assert_same_rows(
        valid_df.select("owner", "table_name", "column_name", "held_out"), expected
    )


def test_prefixes_are_learned_without_held_out_label_leakage(spark, data_dir):
    catalog_df = Warehouse(spark, str(data_dir / "sf0.01")).catalog()
    baseline = learn_column_prefixes(catalog_df)
    assert baseline.accuracy >= 0.8
    assert (
        baseline.predictions.filter("confidence BETWEEN 0 AND 1").count()
        == catalog_df.count()
    )

    new_name = F.when(
        F.col("held_out"), F.overlay("column_name", F.lit("XML"), 1)
    ).otherwise(F.col("column_name"))
    split_df = catalog_df.join(
        baseline.predictions.select("line_no", "held_out"), "line_no"
    )
    relabeled = learn_column_prefixes(
        split_df.withColumn("column_name", new_name).drop("held_out")
    )
    assert_same_rows(
        *(
            model.predictions.select("line_no", "predicted_prefix")
            for model in (baseline, relabeled)
        )
    )


@pytest.mark.parametrize(("name", "guess"), [("SEM PREFIXO", "TXT"), ("NOM_A", "NOM")])
def test_prefix_model_handles_zero_or_one_label(spark, name, guess):
    result = learn_column_prefixes(make_catalog(spark, [{"column_name": name}]))
    assert (
        collect_tuples(result.predictions, "predicted_prefix") == [(guess,)]
        and result.accuracy is None
    )


def test_empty_table_has_no_frequent_values(spark):
    assert frequent_values({"t": local_frame(spark, [], "text string")}).count() == 0
