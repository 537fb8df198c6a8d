"""Attempts of the HTTP transport; the opener is replaced, so nothing is sent."""

from __future__ import annotations

import http.client
import io
import urllib.error
import urllib.request

import pytest

from lamina.sources.rest import NO_REPLY, HttpTransport


class MadeUpReply(io.BytesIO):
    status = 200


REQUEST = {"endpoint": "orders", "page": 2}


@pytest.mark.parametrize("failure, status", [
    (TimeoutError("timed out"), NO_REPLY),
    (urllib.error.URLError(ConnectionRefusedError()), NO_REPLY),
    (http.client.RemoteDisconnected("closed"), NO_REPLY),
    (http.client.IncompleteRead(b"{"), NO_REPLY),
    (urllib.error.HTTPError("http://api", 503, "busy", {}, None), 503),
])
def test_failed_attempt_can_be_followed_by_success(monkeypatch, failure, status):
    outcomes, sent = [failure, MadeUpReply(b'{"data": []}')], []

    def opener(request, timeout):
        sent.append(request)
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", opener)
    transport = HttpTransport("http://api/", {"orders": "/v1/orders"}, token="made-up")
    assert transport.send(REQUEST, 1)[0] == status
    assert transport.send(REQUEST, 2) == (200, '{"data": []}')
    assert sent[1].full_url == "http://api/v1/orders?page=2"
    assert sent[1].get_header("Authorization") == "Bearer made-up"
