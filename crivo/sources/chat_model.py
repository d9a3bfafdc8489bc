"""A comment generator backed by any service that implements the chat completions API."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Mapping
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ChatModel:
    """A client that sends prompts, which include data dictionary content, to ``base_url``.

    This package must be installed on the executors. The API key is read at request time from the environment
    variable named by ``api_key_variable``, so it never appears in query plans or logs.
    """

    base_url: str
    model: str = ""
    api_key_variable: str | None = None
    temperature: float = 0.2
    max_tokens: int = 180
    timeout_seconds: float = 60
    waits_before_retry: tuple[float, ...] = (1, 4, 16)

    @classmethod
    def from_session(cls, spark: SparkSession) -> ChatModel | None:
        """Build a client from ``spark.crivo.chat.url``, ``.model`` and ``.apiKeyVariable``, if the URL is set."""
        keys = ("url", "model", "apiKeyVariable")
        url, model, api_key_variable = (
            spark.conf.get(f"spark.crivo.chat.{key}", "") for key in keys
        )
        return cls(url, model, api_key_variable or None) if url else None

    @property
    def unavailable_reason(self) -> str | None:
        if self.api_key_variable and not os.environ.get(self.api_key_variable):
            return "LLM_MISSING_API_KEY"
        return None if self.model else "LLM_MISSING_MODEL"

    def __call__(self, request: Mapping[str, Any]) -> str | None:
        """Return the completion for a request, retrying with backoff on HTTP 429 and 5xx errors."""
        for delay in self.waits_before_retry:
            try:
                return self._complete(request["prompt"])
            except HTTPError as error:
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    raise
            time.sleep(delay)
        return self._complete(request["prompt"])

    def _complete(self, prompt: str) -> str | None:
        model_params = {
            "model": self.model,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        body = json.dumps(
            {**model_params, "messages": [{"role": "user", "content": prompt}]}
        )
        url = f"{self.base_url.rstrip('/')}/chat/completions"
        http_request = Request(url, body.encode(), {"Content-Type": "application/json"})
        if self.api_key_variable:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.api_key_variable]}"
            )
        with urlopen(http_request, timeout=self.timeout_seconds) as response:
            match json.load(response):
                case {"choices": [{"message": {"content": list(parts)}}, *_]}:
                    return "\n".join(part["text"] for part in parts if part.get("text"))
                case {"choices": [{"message": {"content": text}}, *_]}:
                    return text
        raise ValueError("The service's answer holds no reply")
