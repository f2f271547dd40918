"""LLM clients for the diagnosis job: a hosted model and two offline stubs for dry runs.

A client is any callable that maps a prompt to a response, optionally accepting an
``idempotency_key``. Jobs take a client factory and call it once per thread in each task.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import urllib.request
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_URL = "spark.gradeflow.model.url"
MODEL_NAME = "spark.gradeflow.model.name"
RESPONSE_STORE = "spark.gradeflow.model.store"
API_KEY_ENV_VAR = "GRADEFLOW_MODEL_KEY"


@dataclass(frozen=True)
class HostedModel:
    """Client for a chat-completions HTTP endpoint, which most providers offer.

    The API key is read from the executor environment, so it never appears in query plans or
    serialized tasks.
    """

    url: str
    name: str
    key_variable: str = API_KEY_ENV_VAR
    timeout_seconds: float = 120

    @classmethod
    def configured(cls, spark: SparkSession) -> HostedModel | None:
        """Create a client from the Spark config, or return None if no model URL is set."""
        url = spark.conf.get(MODEL_URL, None)
        return cls(url, spark.conf.get(MODEL_NAME)) if url else None

    def connect(self) -> HostedModel:
        """Return this client, failing fast if the API key is missing. Used as a client factory."""
        if not os.environ.get(self.key_variable):
            raise RuntimeError(f"set {self.key_variable} to the key for {self.url}")
        return self

    def __call__(self, prompt: str, idempotency_key: str | None = None) -> str:
        """Return the model's response. A rejected request raises an error with the HTTP status."""
        payload = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[self.key_variable]}"
        )
        if idempotency_key:
            request.add_header("Idempotency-Key", idempotency_key)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


class DigestModel:
    """Stub client that returns the prompt's SHA-256 digest, for free and verifiable dry runs."""

    def __call__(self, prompt: str) -> str:
        """Return the hex digest of the prompt."""
        return hashlib.sha256(prompt.encode()).hexdigest()


class FlakyModel(DigestModel):
    """Stub client that simulates failures based on the first hex digit of the digest.

    Digit 0 always fails with a 503, 1 fails twice before succeeding, and 2 fails once. Digit 3
    always fails with a 429 quota error.
    """

    def __init__(self) -> None:
        self._outages = 0

    def __call__(self, prompt: str) -> str:
        """Return the digest, or raise the simulated error for this prompt."""
        digest = super().__call__(prompt)
        if digest[0] == "3":
            raise RuntimeError("429 quota")
        if digest[0] == "0":
            raise RuntimeError("503 unavailable")
        if self._outages < {"1": 2, "2": 1}.get(digest[0], 0):
            self._outages += 1
            raise RuntimeError("503 unavailable")
        self._outages = 0
        return digest
