"""Tests for the default HTTP transport, with the network call mocked."""

import io
import urllib.error
import urllib.request

import pytest

from blockreach.sources.service import FeatureService

SERVICE = FeatureService("https://maps.example.test/0//", where="TIPO = 'ñ'")


def test_fetch_count_sends_expected_request(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        response = io.BytesIO(b'{"count":7}')
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert SERVICE.fetch_count() == '{"count":7}'
    assert calls == [
        (
            "https://maps.example.test/0/query?f=json&where=TIPO+%3D+%27%C3%B1%27&returnCountOnly=true",
            60,
        )
    ]


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (TimeoutError(), (None, None)),
        (urllib.error.HTTPError("", 503, "busy", {}, io.BytesIO()), (503, "busy")),
    ],
)
def test_transport_converts_errors_to_retryable_responses(monkeypatch, error, reply):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert SERVICE.transport(SERVICE.layer_url, {}, 1.0) == reply
    assert SERVICE.fetch_count() is None
