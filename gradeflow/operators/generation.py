"""Batch text generation over a column of prompts, using a caller-supplied model client."""

import inspect
import math
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, sha2, struct, to_json
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Client = Callable[[str], str]
ClientFactory = Callable[[], Client]

CIRCUIT_OPEN_ERROR = "not asked, since the model kept failing"


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and rate limit settings for model calls.

    Attributes:
        attempts: maximum number of calls per prompt.
        wait_seconds: delay between retries.
        retry_on: only errors whose message contains this string are retried.
        concurrency: maximum concurrent calls; defaults to ``threads`` per executor core.
        threads: maximum concurrent calls per task.
        instalments: minimum number of batches in which a job saves its responses. A killed job
            loses only the batch in progress.
        instalment_size: approximate maximum number of prompts per batch.
        calls_per_second: rate limit across all tasks, including retries.
        burst: number of calls the rate limit allows at once after an idle period.
        quota: maximum number of prompts per job run. The rest are deferred to the next run.
        give_up_after: number of consecutive failed prompts after which a task stops sending
            prompts and the job ends with the current batch. By default every prompt is tried.
    """

    attempts: int = 3
    wait_seconds: float = 5
    retry_on: str = "503"
    concurrency: int | None = None
    threads: int = 4
    instalments: int = 1
    instalment_size: int = 50_000
    calls_per_second: float | None = None
    burst: int = 1
    quota: int | None = None
    give_up_after: int | None = None

    def __post_init__(self) -> None:
        if min(self.attempts, self.threads, self.instalments, self.instalment_size) < 1:
            raise ValueError("attempts, threads and instalments must be at least 1")
        if self.burst < 1 or (
            self.calls_per_second is not None and self.calls_per_second <= 0
        ):
            raise ValueError("the rate must be positive and the burst at least 1")
        if any(
            limit is not None and limit < 1
            for limit in (self.quota, self.give_up_after)
        ):
            raise ValueError(
                "the quota and the failures to give up after must be at least 1"
            )

    @property
    def may_stop_early(self) -> bool:
        """Whether a run may defer prompts to the next run, in which case their order matters."""
        return bool(self.quota or self.give_up_after)


DEFAULT_POLICY = CallPolicy()


class TokenBucket:
    """One task's share of a distributed token bucket rate limiter that needs no coordination.

    Token ``n`` becomes available ``n / rate`` seconds after the epoch, belongs to task
    ``n % tasks``, and expires once ``burst`` newer tokens are available. This allows at most
    ``rate * t + burst`` calls in ``t`` seconds. Under clock skew the rate limit still holds, but
    each executor may add to the burst.
    """

    def __init__(self, rate: float, burst: int, task: int, tasks: int) -> None:
        self._rate = rate
        self._burst = burst
        self._task = task
        self._tasks = tasks
        # Start empty, since a retried task cannot know which tokens its earlier attempt consumed.
        self._next = self._own_token(time.time() * rate)
        self._drawing = threading.Lock()

    def take(self) -> None:
        """Block until a token is available, then consume it."""
        with self._drawing:
            token = max(
                self._next, self._own_token(time.time() * self._rate - self._burst + 1)
            )
            self._next = token + self._tasks
        time.sleep(max(token / self._rate - time.time(), 0))

    def _own_token(self, min_token: float) -> int:
        return (
            math.ceil((min_token - self._task) / self._tasks) * self._tasks + self._task
        )


class CircuitBreaker:
    """Tracks consecutive prompt failures across all threads of a task."""

    def __init__(self, failure_threshold: int | None) -> None:
        self._limit = failure_threshold or math.inf
        self._failures = 0
        self._counting = threading.Lock()

    @property
    def is_open(self) -> bool:
        """Whether to skip new prompts. A successful in-flight call closes the circuit again."""
        return self._failures >= self._limit

    def record(self, failed: bool) -> None:
        """Record a prompt's final outcome, after any retries."""
        with self._counting:
            self._failures = self._failures + 1 if failed else 0


def generate_text(
    prompts: DataFrame,
    client_factory: ClientFactory,
    policy: CallPolicy = DEFAULT_POLICY,
    scope: str = "",
) -> DataFrame:
    """Call the model for each ``prompt`` and add ``diagnosis``, ``attempts`` and ``error`` columns.

    Each thread creates one client. A failed prompt records its error without failing the task.
    Spark reruns tasks on executor loss and on every action, so write the result once and read it
    back. Prompts skipped by the circuit breaker (``give_up_after``) have 0 attempts.

    A client that accepts ``idempotency_key`` receives a hash of ``scope`` and the whole input row.
    The key is stable across call and task retries, so the model provider can return a cached
    response without charging again.
    """
    require_client(client_factory)
    schema = StructType(list(prompts.schema))
    schema.add("diagnosis", "string").add("attempts", "integer").add("error", "string")

    num_threads = min(policy.threads, policy.concurrency or policy.threads)
    num_cores = prompts.sparkSession.sparkContext.defaultParallelism
    num_tasks = policy.concurrency // num_threads if policy.concurrency else num_cores

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local = threading.local()
        rate = policy.calls_per_second
        limiter = rate and TokenBucket(
            rate, policy.burst, TaskContext.get().partitionId(), num_tasks
        )
        breaker = CircuitBreaker(policy.give_up_after)

        def call_model(prompt: str, key: str) -> str:
            if limiter:
                limiter.take()
            return (
                local.client(prompt, idempotency_key=key)
                if local.takes_key
                else local.client(prompt)
            )

        def process_prompt(prompt: str, key: str) -> tuple[str | None, int, str | None]:
            if breaker.is_open:
                return None, 0, CIRCUIT_OPEN_ERROR
            if not hasattr(local, "client"):
                local.client = client_factory()
                local.takes_key = _accepts_idempotency_key(local.client)
            text, attempts, error = call_with_retries(
                lambda p: call_model(p, key), prompt, policy
            )
            breaker.record(failed=error is not None)
            return text, attempts, error

        with ThreadPoolExecutor(num_threads) as pool:
            for batch in filter(len, batches):
                results = pool.map(
                    process_prompt,
                    batch["prompt"].to_pylist(),
                    batch["_key"].to_pylist(),
                )
                texts, attempts, errors = zip(*results, strict=True)
                yield (
                    batch.drop_columns("_key")
                    .append_column("diagnosis", pa.array(texts, pa.string()))
                    .append_column("attempts", pa.array(attempts, pa.int32()))
                    .append_column("error", pa.array(errors, pa.string()))
                )

    key = sha2(concat(lit(scope), to_json(struct("*"))), 256)
    return (
        prompts.repartition(num_tasks)
        .withColumn("_key", key)
        .mapInArrow(process_partition, schema)
    )


def require_client(client_factory: ClientFactory | None) -> None:
    """Fail fast with a ``ValueError`` unless a callable client factory was supplied."""
    if not callable(client_factory):
        raise ValueError("a model client is required: pass a function that makes one")


def call_with_retries(
    client: Client, prompt: str, policy: CallPolicy
) -> tuple[str | None, int, str | None]:
    """Call the model for one prompt and return the response, attempt count and any final error."""
    attempt = 1
    while True:
        try:
            text = client(prompt)
        except Exception as error:
            if policy.retry_on not in str(error) or attempt == policy.attempts:
                return (
                    None,
                    attempt,
                    _sanitize_surrogates(str(error) or type(error).__name__),
                )
        else:
            if not isinstance(text, str):
                return None, attempt, "the model returned no text"
            return _sanitize_surrogates(text), attempt, None
        time.sleep(policy.wait_seconds)
        attempt += 1


def _accepts_idempotency_key(client: Client) -> bool:
    with suppress(ValueError):
        return "idempotency_key" in inspect.signature(client).parameters
    return False


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which can appear at the end of a truncated response."""
    return text.encode(errors="replace").decode()
