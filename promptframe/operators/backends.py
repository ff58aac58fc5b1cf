"""Model backends for ``generate``.

A backend is a picklable, zero-argument factory returning an object with
``complete(prompt: str, config: GenerationConfig) -> str``.  The factory runs
once per Spark task on the executor, so clients, sessions and connection pools
are built once per task rather than once per row.

* ``DigestBackend``   offline and deterministic: replies with the MD5 hex digest
  of the prompt.  Used for dry runs, plan checks and tests; it says nothing
  about reply quality.
* ``HttpBackend``     a self-hosted text-generation endpoint speaking the public
  text-generation-inference JSON protocol (``POST /generate`` with ``inputs``
  and ``parameters``, reply ``generated_text``).  Request and reply mapping are
  parameters, and the transport can be injected.
* ``RecordedBackend`` replays replies recorded earlier, keyed by prompt.
"""

from __future__ import annotations

import hashlib
import json
import os
import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class GenerationConfig:
    """Sampling settings sent with every request."""

    temperature: float = 0.2
    max_output_tokens: int = 256
    top_k: int = 40
    top_p: float = 0.8


# Settings per kind of job: hosted-model replies, insights and verdicts; code
# (SQL) drafting; the self-hosted reply model.
REPLY_SETTINGS = GenerationConfig(temperature=0.2, max_output_tokens=256, top_k=40, top_p=0.8)
CODEGEN_SETTINGS = GenerationConfig(temperature=0.3, max_output_tokens=512, top_k=40, top_p=0.8)
SELFHOSTED_SETTINGS = GenerationConfig(temperature=0.4, max_output_tokens=128, top_k=40, top_p=0.8)


class ModelError(RuntimeError):
    """A request that failed; ``retryable`` tells the caller whether to try again."""

    def __init__(self, message: str, retryable: bool = True, kind: str = "error"):
        super().__init__(message)
        self.retryable = retryable
        self.kind = kind


class ModelTimeout(ModelError):
    def __init__(self, message: str = "request timed out"):
        super().__init__(message, retryable=True, kind="timeout")


def prompt_digest(prompt: str) -> str:
    return hashlib.md5(prompt.encode("utf-8")).hexdigest()


class _DigestClient:
    def complete(self, prompt: str, config: GenerationConfig) -> str:
        return prompt_digest(prompt)


@dataclass(frozen=True)
class DigestBackend:
    """Offline backend: the reply is the MD5 hex digest of the prompt."""

    def __call__(self) -> _DigestClient:
        return _DigestClient()


def tgi_request(prompt: str, config: GenerationConfig) -> dict:
    return {
        "inputs": prompt,
        "parameters": {
            "max_new_tokens": config.max_output_tokens,
            "temperature": config.temperature,
            "top_k": config.top_k,
            "top_p": config.top_p,
        },
    }


def tgi_reply(body: object) -> str:
    if isinstance(body, list):
        body = body[0] if body else {}
    if not isinstance(body, dict) or "generated_text" not in body:
        raise ModelError("reply has no generated_text", retryable=False)
    return str(body["generated_text"])


def urllib_transport(url: str, payload: bytes, timeout: float, headers: Mapping[str, str]) -> tuple[int, bytes]:
    req = urllib.request.Request(url, data=payload, headers=dict(headers), method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read() if exc.fp else b""
    except (socket.timeout, TimeoutError) as exc:
        raise ModelTimeout(str(exc)) from exc
    except urllib.error.URLError as exc:
        if isinstance(exc.reason, (socket.timeout, TimeoutError)):
            raise ModelTimeout(str(exc)) from exc
        raise ModelError(f"connection failed: {exc.reason}") from exc


class _HttpClient:
    def __init__(self, spec: "HttpBackend"):
        self.spec = spec
        self.url = f"{spec.base_url.rstrip('/')}{spec.route}"

    def complete(self, prompt: str, config: GenerationConfig) -> str:
        payload = json.dumps(self.spec.build_request(prompt, config)).encode("utf-8")
        status, body = self.spec.transport(self.url, payload, self.spec.timeout,
                                            {"Content-Type": "application/json", **self.spec.headers})
        if status >= 500 or status == 429:
            raise ModelError(f"HTTP {status}", retryable=True)
        if status >= 400:
            raise ModelError(f"HTTP {status}", retryable=False)
        try:
            parsed = json.loads(body.decode("utf-8"))
        except (UnicodeDecodeError, json.JSONDecodeError) as exc:
            raise ModelError(f"unreadable reply: {exc}", retryable=False) from exc
        return self.spec.parse_reply(parsed)


@dataclass(frozen=True)
class HttpBackend:
    """A text-generation HTTP endpoint, e.g. ``HttpBackend.at('10.0.0.5', 8080)``.

    ``headers`` go with every request; a hosted model's authorization belongs there.
    They stay out of the backend's printed form.
    """

    base_url: str
    route: str = "/generate"
    timeout: float = 30.0
    build_request: Callable[[str, GenerationConfig], dict] = tgi_request
    parse_reply: Callable[[object], str] = tgi_reply
    transport: Callable[[str, bytes, float, Mapping[str, str]], tuple[int, bytes]] = urllib_transport
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, host: str, port: int | str, **kwargs) -> "HttpBackend":
        return cls(base_url=f"http://{host}:{port}", **kwargs)

    def __call__(self) -> _HttpClient:
        return _HttpClient(self)


class _RecordedClient:
    def __init__(self, replies: Mapping[str, str], default: str | None):
        self.replies = replies
        self.default = default

    def complete(self, prompt: str, config: GenerationConfig) -> str:
        if prompt in self.replies:
            return self.replies[prompt]
        if self.default is None:
            raise ModelError("no recorded reply for prompt", retryable=False)
        return self.default


@dataclass(frozen=True)
class RecordedBackend:
    """Replays replies recorded for known prompts (small, fixed mappings only)."""

    replies: Mapping[str, str] = field(default_factory=dict)
    default: str | None = None

    def __call__(self) -> _RecordedClient:
        return _RecordedClient(dict(self.replies), self.default)


BACKEND_CONF = "spark.promptframe.backend"
BACKEND_VARIABLE = "PROMPTFRAME_BACKEND"


def backend_from_conf(spark):
    """Backend named by the session setting ``spark.promptframe.backend`` or else by ``PROMPTFRAME_BACKEND``.

    ``digest`` gives the offline ``DigestBackend``; ``http://host:port`` gives an
    ``HttpBackend`` for that endpoint.  Without a setting there is no backend to
    fall back on: digests must never reach customers as replies by mistake.
    """
    spec = spark.conf.get(BACKEND_CONF, None) or os.environ.get(BACKEND_VARIABLE)
    if not spec:
        raise ValueError(f"no model backend: pass one, or set {BACKEND_CONF} or {BACKEND_VARIABLE}")
    if spec == "digest":
        return DigestBackend()
    if spec.startswith("http://") or spec.startswith("https://"):
        return HttpBackend(base_url=spec)
    raise ValueError(f"unknown backend {spec!r}")

