"""End-to-end tests for job output, failure handling and resuming. Table contents are synthetic."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crivo import cli
from crivo.errors import AuditInputError, MissingColumnsError
from crivo.operators.candidates import annotate_catalog, rule_candidates
from crivo.operators.checks import data_issues, data_metrics, run_checks
from crivo.operators.context import column_context, table_context
from crivo.plans import data_audit, full_audit, model_audit
from crivo.plans.full_audit import FullAudit
from crivo.plans.job_file import JobFile
from crivo.plans.quarantine import quarantine_rows
from crivo.queries import sql
from crivo.queries.tax_office import INVOICE_CHECKS, INVOICE_KEY, INVOICES
from crivo.runtime.frames import local_frame
from crivo.sinks.reports import Report
from crivo.sources.dictionaries import UnifiedExport
from crivo.sources.samples import StoredTables
from crivo.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    make_catalog,
    connect_duckdb,
    make_export,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)
from tests.shop import build_shop_dictionary_lines

CUSTOMER_ROWS = [
    (3, "123", None),
    (1, "52998224725", "NULL"),
    (2, " 11111111111", " "),
    (4, "456", None),
]


@pytest.fixture(scope="module")
def customers(spark):
    return local_frame(
        spark, CUSTOMER_ROWS, "cod_cliente int, num_cpf string, dsc_email string"
    )


def test_model_report_preserves_previous_runs_and_schema_of_empty_sections(
    spark, tmp_path
):
    compliant_row = {
        "column_name": "SEQ_A",
        "data_type": "NUMBER",
        "col_comments": "a",
        "tab_comments": "b",
    }
    compliant_row["constraints"] = "PK_A (PRIMARY KEY, ENABLED)"
    shop_export, compliant_export = (
        UnifiedExport(make_export(spark, lines))
        for lines in (build_shop_dictionary_lines(), [compliant_row])
    )
    first = model_audit.run_model_audit(
        spark, shop_export, str(tmp_path), run_stamp="20250101_0000"
    )
    second = model_audit.run_model_audit(spark, compliant_export, str(tmp_path))

    assert re.fullmatch(r"\d{8}_\d{4}", second.run_stamp)
    assert (
        len(
            list(
                tmp_path.glob(
                    "issues_metadados/*/run_stamp=20250101_0000/schema_name=loja"
                )
            )
        )
        == 5
    )
    for section, expected_count in (
        (model_audit.ISSUES, 22),
        (model_audit.MEASURES, 22),
        (model_audit.INDICATORS, 14),
    ):
        assert (
            first.read(section).filter(F.length("description") > 5).count()
            == expected_count
        )

    reopened = Report(spark, second.folder, second.run_stamp)
    assert reopened.read(model_audit.INDICATORS).count() == 14
    assert reopened.read(model_audit.ISSUES).count() == 0
    assert sorted(reopened.read(model_audit.ISSUES).dtypes) == sorted(
        first.read(model_audit.ISSUES).dtypes
    )
    assert spark.read.parquet(f"{first.folder}/{model_audit.ISSUES}").count() == 22
    assert collect_tuples(reopened.read("runs"), "status") == [("SUCCESS",)]
    with pytest.raises(AuditInputError, match="already holds"):
        model_audit.run_model_audit(
            spark, compliant_export, str(tmp_path), run_stamp="20250101_0000"
        )
    with pytest.raises(AuditInputError, match="already holds"):
        FullAudit(
            spark, compliant_export, StoredTables({}), str(tmp_path), "20250101_0000"
        ).run()


def test_failed_run_is_recorded_with_reason(spark, tmp_path):
    dictionary = UnifiedExport(
        make_export(spark, build_shop_dictionary_lines()).drop("data_type")
    )
    with pytest.raises(MissingColumnsError):
        model_audit.run_model_audit(spark, dictionary, str(tmp_path), run_stamp="s")
    with pytest.raises(AuditInputError, match="Unknown sample source"):
        data_audit.run_data_audit(
            spark, dictionary, "excel", str(tmp_path), run_stamp="s"
        )
    for audit, cause in ((model_audit, "data_type"), (data_audit, "sample source")):
        (run,) = (
            Report(spark, f"{tmp_path}/{audit.REPORT_FOLDER}", "s")
            .read("runs")
            .collect()
        )
        assert run.status == "FAILED" and cause in run.reason


def test_dropping_table_comments_disables_their_rule(spark):
    sections = model_audit.model_sections(
        make_catalog(
            spark, build_shop_dictionary_lines(), drop_columns=["TAB_COMMENTS"]
        )
    )
    assert "tab_comments" not in sections[model_audit.CATALOG].columns
    assert sections[model_audit.ISSUES].count() == 21


@pytest.mark.parametrize("schema_folders", [True, False])
@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_sections_round_trip_in_every_format(
    spark, tmp_path, file_format, schema_folders
):
    rows = [("007", ' "é",\n d\'água ', 1.5), ("", "", None), ("loja", None, -0.25)]
    rows += [
        ("x" * 300, "too long for a folder", 1.0),
        ("x" * 301, "longer still", 2.0),
    ]
    section_df = local_frame(
        spark, rows, "schema_name string, text string, number double"
    )
    report = Report(
        spark, str(tmp_path), file_format=file_format, schema_folders=schema_folders
    )
    report.write({"notes": section_df, "none": section_df.limit(0)})
    assert_same_rows(report.read("notes"), section_df)
    assert report.read("none").count() == 0
    assert len(list(tmp_path.glob("notes/**/part-*"))) == (5 if schema_folders else 1)


def test_csv_report_serializes_arrays_as_json(spark, tmp_path):
    report = Report(spark, str(tmp_path), file_format="csv")
    report.write_notes(
        "rejected_files",
        local_frame(spark, [(["OWNER", "NULLABLE"],)], "missing array<string>"),
    )
    assert collect_tuples(report.read("rejected_files")) == [('["OWNER","NULLABLE"]',)]


def test_checks_that_cannot_run_are_reported_as_issues(spark, customers):
    candidates_df = rule_candidates(
        annotate_catalog(make_catalog(spark, build_shop_dictionary_lines()))
    )
    unsupported_df = candidates_df.filter("column_name = 'NUM_CPF'").withColumn(
        "metric", F.lit("Timeliness")
    )
    tables = {
        ("loja", "cliente"): customers,
        ("LOJA", "Pedidos"): customers,
        ("rh", "cliente"): customers,
    }
    tables["loja", "HISTORICO_SITUACAO_DOCUMENTO_FISCAL"] = local_frame(
        spark, [], "txt_nota string"
    )
    results_df = run_checks(
        candidates_df.unionByName(unsupported_df), StoredTables(tables)
    )

    issues_df = data_issues(results_df)
    assert collect_tuples(
        issues_df, "column_name", "issue", "invalid_rows", "examples"
    ) == [
        ("DAT_PEDIDO", "MISSING_COLUMN", 0, ""),
        ("DSC_EMAIL", "NO_VALUES", 0, ""),
        ("NUM_CPF", "INVALID_FORMAT", 3, "11111111111 | 123 | 456"),
        ("NUM_CPF", "UNSUPPORTED_METRIC", 0, ""),
        ("TXT_NOTA", "MISSING_SAMPLE", 0, ""),
    ]
    assert all(
        row["message"] and row["dimension"] and row["priority"]
        for row in collect_dicts(issues_df)
    )
    assert data_metrics(results_df).filter("metric = 'Timeliness'").count() == 0


class FailingTableSource(StoredTables):
    """Table source that raises ``error`` whenever a read includes ``schema``."""

    def __init__(self, tables, schema, error):
        super().__init__(tables)
        self.schema, self.error = schema, error

    def read(self, checks):
        if not checks.filter(F.col("scope") == self.schema).isEmpty():
            raise self.error
        return super().read(checks)


@pytest.mark.parametrize(
    "error",
    [OSError("disk gone"), KeyboardInterrupt()],
    ids=["failure", "interruption"],
)
def test_resumed_full_audit_writes_no_duplicates_and_skips_completed_schemas(
    spark, customers, tmp_path, error
):
    names_by_batch = (
        spark.range(9)
        .selectExpr("concat('s', id) AS name")
        .groupBy(F.pmod(F.xxhash64("name"), 2).alias("wave"))
    )
    schemas = completed_schema, failing_schema = [
        name for _, name in sorted(names_by_batch.agg(F.min("name")).collect())
    ]
    dictionary = UnifiedExport(
        make_export(
            spark,
            [
                line
                for schema in schemas
                for line in build_shop_dictionary_lines(schema)
            ],
        )
    )
    samples = StoredTables({(schema, "cliente"): customers for schema in schemas})
    audit = FullAudit(
        spark,
        dictionary,
        FailingTableSource(samples.tables, failing_schema, error),
        str(tmp_path),
        "stamp",
    )
    if isinstance(error, OSError):
        expected_status = ("FAILED", "data_audit", "OSError: disk gone")
        audit.run(waves=1)
    else:
        expected_status = ("PENDING", None, None)
        with pytest.raises(KeyboardInterrupt):
            audit.run(waves=2)
    statuses = collect_tuples(
        audit.ledger.read(), "schema_name", "status", "stage", "reason"
    )
    assert set(statuses) == {
        (completed_schema, "SUCCESS", None, None),
        (failing_schema, *expected_status),
    }
    completed_files = set(tmp_path.glob(f"**/schema_name={completed_schema}/*"))

    summary_df = FullAudit(spark, dictionary, samples, str(tmp_path), "stamp").run()
    counts = (3, 13, 22, 3, 3, 5, 1, 6, 2)
    assert collect_tuples(summary_df) == [
        (schema, "SUCCESS", None, None, *counts) for schema in sorted(schemas)
    ]
    assert audit.model_report.read(model_audit.ISSUES).count() == 22 * len(schemas)
    assert audit.data_report.read(data_audit.METRICS).count() == 6 * len(schemas)
    assert completed_files and completed_files == set(
        tmp_path.glob(f"**/schema_name={completed_schema}/*")
    )


def test_schema_failures_are_isolated_in_large_audit(spark, tmp_path, monkeypatch):
    names = [f"s{number}" for number in range(300)]
    failing_schemas, storage_down = set(names[7::60]), True

    # Stub both audits, which would take minutes to run this many times.
    def fake_audit(audit, schemas, catalog):
        if storage_down or failing_schemas.intersection(
            name for (name,) in schemas.collect()
        ):
            raise full_audit._StageFailed("data_audit", "unreadable") from OSError(
                "unreadable"
            )
        audit.ledger.upsert(full_audit._status_rows(schemas, "SUCCESS"))

    monkeypatch.setattr(FullAudit, "_audit", fake_audit)
    dictionary = UnifiedExport(make_export(spark, [{"owner": name} for name in names]))
    audit = FullAudit(spark, dictionary, StoredTables({}), str(tmp_path), "stamp")
    with pytest.raises(OSError):
        audit.run()
    assert collect_tuples(audit.ledger.read().groupBy("status").count()) == [
        ("PENDING", 300)
    ]

    storage_down = False
    statuses = dict(collect_tuples(audit.run(), "schema_name", "status"))
    assert len(failing_schemas) == 5 and statuses == {
        name: "FAILED" if name in failing_schemas else "SUCCESS" for name in names
    }
    failing_schemas = set()
    assert collect_tuples(audit.run().groupBy("status").count()) == [("SUCCESS", 300)]


def test_quarantine_splits_invoices_unchanged_and_rerun_overwrites_both_tables(
    spark, odd_folder, tmp_path
):
    invoices_df = Warehouse(spark, odd_folder).table(INVOICES)
    for input_df in (invoices_df, invoices_df.filter("seq_nota < 50")):
        quarantine_rows(input_df, INVOICE_KEY, INVOICE_CHECKS, str(tmp_path))
        clean_df, quarantine_df = (
            spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine")
        )
        combined_df = clean_df.unionByName(quarantine_df.drop("failed_columns"))
        assert combined_df.dtypes == invoices_df.dtypes
        assert_same_rows(combined_df, input_df.distinct())


def test_cli_audits_local_folders(spark, tmp_path):
    header = "OWNER|TABLE_NAME|NUM_ROWS|COLUMN_NAME|DATA_TYPE|NULLABLE|DEFAULT_ON_NULL|CONSTRAINTS\n"
    inputs = {
        "dictionaries/metadados_frota.csv": header
        + "F|CARROS|0|NUM_PLACA|CHAR|Y|N|\nF|VW_X|0|X|CHAR|Y|N|\n",
        "dictionaries/metadados_rota.csv": "OWNER\n",
        "samples/frota/amostra_carros.csv": "num_placa\nABC1D23\n123\n",
        "samples/frota/cortado.csv": 'A\n"1',
    }
    for path, text in inputs.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    config = {
        "dictionary": {"folder": f"{tmp_path}/dictionaries"},
        "samples": {"folder": f"{tmp_path}/samples"},
        "output": f"{tmp_path}/out",
        "exclusions": ["VW_"],
        "rules": {"disabled_rules": ["MQRL011", "MQRL012", "MQRL013", "MQRL014"]},
        "site_rules": [
            {"code": "SITE1", "description": "Empty table", "condition": "num_rows = 0"}
        ],
        "formats": [
            {
                "tag": "PLACA",
                "name_tokens": ["PLACA"],
                "pattern": "[A-Z]{3}[0-9][A-Z][0-9]{2}",
            }
        ],
        "comments": {"drafts": True},
    }

    def run_cli(job, **overrides):
        (tmp_path / "job.json").write_text(json.dumps({**config, **overrides}))
        return cli.main([job, str(tmp_path / "job.json"), "--run-stamp", "s"], spark)

    assert run_cli("data-audit", samples={"excel": "x"}) == cli.EXIT_UNUSABLE_INPUT
    assert run_cli("model-audit", exclusion=[]) == cli.EXIT_UNUSABLE_INPUT
    assert run_cli("full-audit") == cli.EXIT_FAILED_SCHEMAS

    model_report, data_report = (
        Report(spark, f"{tmp_path}/out/{job.REPORT_FOLDER}", "s")
        for job in (model_audit, data_audit)
    )
    assert collect_tuples(
        model_report.read(model_audit.ISSUES),
        "rule",
        "suggested_value",
        "suggested_source",
    ) == [
        ("MQME008", "Número de placa no registro de carros.", "DRAFT"),
        ("MQME012", "CARRO", "RULES"),
        ("MQME027", "Lista os valores possíveis de carros.", "DRAFT"),
        ("SITE1", "", ""),
    ]
    assert collect_tuples(
        data_report.read(data_audit.METRICS), "semantic_tag", "value"
    ) == [("PLACA", "50.00")]
    assert collect_tuples(
        model_report.read("rejected_files"), "schema_name", "status"
    ) == [("rota", "MISSING_COLUMNS")]
    assert collect_tuples(
        data_report.read("rejected_sample_files"), "table_name", "status"
    ) == [("CORTADO", "MALFORMED")]


def test_readme_example_runs_and_example_job_files_parse(spark, data_dir):
    root = Path(__file__).parent.parent
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (root / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "folder": data_dir / "sf0.001"})
    for path in root.glob("examples/*.json"):
        job = JobFile(spark, json.loads(path.read_text(encoding="utf-8")))
        assert job.options() and job.output()
        assert bool(job.replies()) == ("comments" in job.entries)


def test_tables_without_dictionary_are_audited_from_profile(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.001"
    example = (
        Path(__file__).parent.parent / "examples" / "stored_tables.json"
    ).read_text(encoding="utf-8")
    job_file = tmp_path / "job.json"
    job_file.write_text(
        json.dumps(
            {
                **json.loads(example.replace("/data/", f"{folder}/")),
                "output": str(tmp_path),
            }
        )
    )
    assert (
        cli.main(["data-audit", str(job_file), "--run-stamp", "s"], spark)
        == cli.EXIT_OK
    )

    metrics_df = Report(spark, f"{tmp_path}/{data_audit.REPORT_FOLDER}", "s").read(
        data_audit.METRICS
    )
    expected_sql = "SELECT upper(column_name) AS column_name, score FROM stored_conformity WHERE table_name = 'municipio'"
    conformity_df = metrics_df.filter("metric = 'Format Conformity'").select(
        "column_name", "score"
    )
    assert_same_rows(
        conformity_df,
        fetch_sql_rows(connect_duckdb(folder), sql.with_dependencies(expected_sql)),
    )
