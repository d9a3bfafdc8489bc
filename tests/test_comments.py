"""Tests for comment requests, cached generation and the chat client. All replies, URLs and API keys are fake."""

import io
import json
from urllib.error import HTTPError

import pytest

from crivo.operators.comments import COMMENT_RULES
from crivo.operators.issues import issues_for_codes
from crivo.operators.suggestions import with_suggestions
from crivo.plans.comment_generation import CommentGeneration
from crivo.plans.job_file import JobFile
from crivo.queries import design, remediation
from crivo.runtime.frames import local_frame
from crivo.sources import chat_model
from crivo.sources.chat_model import ChatModel
from tests.helpers import (
    assert_same_rows,
    make_catalog,
    make_export,
    collect_dicts,
    collect_tuples,
)
from tests.shop import build_shop_dictionary_lines

SERVICE_URL = "https://chat.example/v1"


def test_prompt_embeds_context_and_determines_request_key(spark, odd_folder):
    requests = collect_dicts(remediation.column_comment_requests(spark, odd_folder))
    requests += collect_dicts(remediation.table_comment_requests(spark, odd_folder))
    for request in requests:
        context = json.loads(request["prompt"][request["prompt"].index("{") :])
        assert request.items() >= context.items()
        assert set(request) - set(context) <= {
            "line_no",
            "schema_name",
            "issues",
            "request_key",
            "prompt",
        }
    assert len({request["request_key"] for request in requests}) == len(
        {request["prompt"] for request in requests}
    )


def test_cache_avoids_repeated_generator_calls(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def generator(request):
        call_count.add(1)
        return f"{request['prompt']} {1 // request['context']['n']}"

    def run_generation(*request_ids, generator=generator, **options):
        rows = [
            (f"key{n}", "column", "Descreva", json.dumps({"n": n})) for n in request_ids
        ]
        requests_df = local_frame(
            spark,
            rows,
            "request_key string, kind string, prompt string, context_json string",
        )
        replies_df = CommentGeneration(
            f"{tmp_path}/cache", generator, **options
        ).answer(requests_df)
        results_df = replies_df.selectExpr(
            "request_key", "reply_text", "error_text IS NOT NULL", "from_cache"
        )
        return collect_tuples(results_df.distinct()), call_count.value

    assert run_generation(1, generator=None) == ([("key1", None, False, False)], 0)
    assert run_generation(0, 1, 1, instalments=3) == (
        [("key0", None, True, False), ("key1", "Descreva 1", False, False)],
        2,
    )
    assert run_generation(0, 2) == (
        [("key0", None, True, True), ("key2", "Descreva 0", False, False)],
        3,
    )
    assert run_generation(0, 1, retry_failures=True) == (
        [("key0", None, True, False), ("key1", "Descreva 1", False, True)],
        4,
    )


def test_generated_replies_become_suggestions(spark, tmp_path):
    def generator(request):
        context = request["context"]
        if request["kind"] == "table":
            return f'Segue: {{"comment": "Pedidos de {context["related_tables"][0]}."}}'
        if context["column_name"] == "DSC_EMAIL":
            raise TimeoutError("sem\n  resposta")
        return None

    catalog_df = make_catalog(spark, build_shop_dictionary_lines())
    replies = CommentGeneration(f"{tmp_path}/cache", generator)(catalog_df)
    suggestions_df = with_suggestions(
        issues_for_codes(catalog_df, COMMENT_RULES), replies=replies
    )
    assert collect_tuples(
        suggestions_df,
        "column_name",
        "suggested_value",
        "suggested_source",
        "confidence",
        "detail",
    ) == [
        ("", "Pedidos de CLIENTE.", "LLM", 0.9, ""),
        ("DAT_PEDIDO", "", "LLM_NO_RESULT", 0.0, ""),
        ("DSC_EMAIL", "", "LLM_ERROR", 0.0, "sem resposta"),
    ]


def test_comment_generation_requires_a_model(spark, tmp_path):
    make_export(spark, build_shop_dictionary_lines()).write.parquet(
        f"{tmp_path}/dictionary_export.parquet"
    )
    disabled_df = remediation.generate_comments(spark, str(tmp_path))
    assert (
        collect_tuples(disabled_df, "suggested_value", "suggested_source", "ddl")
        == [("", "LLM_DISABLED", "")] * 3
    )
    generated_df = remediation.generate_comments(
        spark, str(tmp_path), lambda request: '{"comment": "Um texto."}'
    )
    assert collect_tuples(generated_df, "suggested_source", "ddl") == [
        ("LLM", "COMMENT ON COLUMN LOJA.CLIENTE.DSC_EMAIL IS 'Um texto.';"),
        ("LLM", "COMMENT ON COLUMN LOJA.PEDIDOS.DAT_PEDIDO IS 'Um texto.';"),
        ("LLM", "COMMENT ON TABLE LOJA.PEDIDOS IS 'Um texto.';"),
    ]


def test_every_undocumented_object_gets_a_one_sentence_draft(spark, odd_folder):
    drafts_df = remediation.draft_comments(spark, odd_folder)
    valid_df = drafts_df.filter(
        r"suggested_source = 'DRAFT' AND suggested_value RLIKE '^\\p{Lu}[^.]+\\.$' AND ddl != ''"
    )
    undocumented_df = design.missing_comment_issues(spark, odd_folder)
    assert_same_rows(
        valid_df.select("line_no", "rule"), undocumented_df.select("line_no", "rule")
    )


@pytest.mark.parametrize(
    ("service", "reason"),
    [
        ({"model": "m", "api_key_variable": "CRIVO_UNSET_KEY"}, "LLM_MISSING_API_KEY"),
        ({}, "LLM_MISSING_MODEL"),
    ],
)
def test_issues_report_missing_api_key_or_model(spark, service, reason):
    job = JobFile(
        spark,
        {"comments": {"chat": {"cache": "unused", "base_url": SERVICE_URL, **service}}},
    )
    suggestions_df = with_suggestions(
        issues_for_codes(make_catalog(spark, [{}]), COMMENT_RULES),
        replies=job.replies(),
    )
    assert collect_tuples(suggestions_df, "suggested_source") == [(reason,)] * 2


@pytest.fixture
def service(monkeypatch):
    """Mock ``urlopen`` so each request consumes the next queued response: a JSON body or an HTTP error status."""
    responses, requests = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        response = responses.pop(0)
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "refused", {}, None)
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(chat_model, "urlopen", fake_urlopen)
    monkeypatch.setenv("CRIVO_TEST_KEY", "made-up")
    return responses, requests


def test_chat_client_retries_only_transient_errors(service):
    responses, requests = service
    model = ChatModel(
        f"{SERVICE_URL}/", "m", "CRIVO_TEST_KEY", waits_before_retry=(0, 0)
    )
    responses += [429, 503, {"choices": [{"message": {"content": "Pronto."}}]}]
    assert model({"prompt": "Olá"}) == "Pronto."
    assert requests[0].full_url == f"{SERVICE_URL}/chat/completions"
    assert requests[0].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "Olá"}
    ]

    responses += [
        {
            "choices": [
                {
                    "message": {
                        "content": [{"text": "a"}, {"type": "image"}, {"text": "b"}]
                    }
                }
            ]
        }
    ]
    assert model({"prompt": ""}) == "a\nb"
    for error_responses, error_type in (
        ([401], HTTPError),
        ([500] * 3, HTTPError),
        ([{"choices": []}], ValueError),
    ):
        responses += error_responses
        with pytest.raises(error_type):
            model({"prompt": ""})
        assert not responses
