import io
import json
import urllib.error
import urllib.parse

import pytest

from playledger.sources import crawler
from playledger.sources.crawler import (
    Answer,
    Service,
    crawl,
    fetch_over_http,
    recorded_ranges,
    iter_pages,
)
from playledger.sources.pages import crawl_outcomes
from tests.compare import rows_of
from tests.rows import page_responses, body, create_df, nested_game

# The API key is a dummy value.
SERVICE = Service("https://catalog.example/games", key="made-up key")
MORE = body(nested_game(1), more=True)
LAST = body(nested_game(2))


def test_requests_include_key_page_size_ordering_and_timeout():
    request = SERVICE.request(3)
    assert request.params == {
        "key": SERVICE.key,
        "page": 3,
        "page_size": 40,
        "ordering": "-rating",
    }
    assert request.timeout_seconds == 30
    assert SERVICE.key not in repr(request) + repr(SERVICE)


@pytest.mark.parametrize(
    ("second", "requests"),
    [
        (Answer(2, 200, MORE), 250),
        (Answer(2, 200, LAST), 2),
        (Answer(2, 200, body(more=True)), 2),
        (Answer(2, 403, MORE), 2),
        (Answer(2, None, None), 2),
        (Answer(2, 200, MORE[:-1]), 2),
        (None, 2),
    ],
)
def test_pagination_stops_at_end_of_crawl(second, requests):
    def fetch(request):
        return second if request.params["page"] == 2 else Answer(1, 200, MORE)

    assert len(list(iter_pages(SERVICE, fetch))) == requests


class FakeResponse(io.BytesIO):
    status = 200


def make_http_error(status: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(SERVICE.url, status, "refused", None, None)


@pytest.mark.parametrize(
    ("replies", "status", "text"),
    [
        ([FakeResponse("é".encode())], 200, "é"),
        ([TimeoutError(), make_http_error(429), FakeResponse(b"late")], 200, "late"),
        ([make_http_error(403)], 403, None),
        ([make_http_error(500), make_http_error(502), TimeoutError()], None, None),
    ],
)
def test_retries_only_transient_failures(monkeypatch, replies, status, text):
    pending_replies = list(replies)

    def fake_urlopen(url, timeout):
        assert (urllib.parse.parse_qs(url.partition("?")[2])["key"], timeout) == (
            [SERVICE.key],
            30,
        )
        if isinstance(reply := pending_replies.pop(0), Exception):
            raise reply
        return reply

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr(crawler, "RETRY_PAUSES_SECONDS", (0, 0))
    response = fetch_over_http(SERVICE.request(1))
    assert (response.http_status, response.body, pending_replies) == (status, text, [])


def test_landed_crawls_are_not_refetched_and_omit_api_key(spark, tmp_path):
    next_url = f"{SERVICE.url}?{urllib.parse.urlencode(SERVICE.request(2).params)}"
    body_with_key = json.dumps({"next": next_url, "results": [nested_game(1)]})
    ranges_df = recorded_ranges(
        create_df(
            spark,
            "api_pages",
            page_responses(1, body_with_key, LAST, MORE) + page_responses(2, MORE),
        ),
        SERVICE,
    )
    landing_path = str(tmp_path / "pages")

    landed_rows = rows_of(
        crawl(ranges_df, SERVICE, landing_path, connect=crawler.replay)
    )
    rerun_df = crawl(ranges_df, SERVICE, landing_path, connect=lambda run: 1 / 0)

    assert rows_of(rerun_df) == landed_rows
    assert "made-up" not in str(landed_rows)
    outcomes_df = crawl_outcomes(rerun_df).select("run_id", "stop_page", "outcome")
    assert rows_of(outcomes_df) == [(1, 2, "last"), (2, 2, "missing")]


def test_combined_page_ranges_match_sequential_crawl(spark, tmp_path):
    bodies_by_run = {
        1: [MORE] * 50,
        2: [*[MORE] * 119, LAST, *[MORE] * 60],
        3: [MORE] * 260,
    }
    pages_df = create_df(
        spark,
        "api_pages",
        [
            page
            for run_id, bodies in bodies_by_run.items()
            for page in page_responses(run_id, *bodies)
        ],
    )

    landed_df = crawl(
        recorded_ranges(pages_df, SERVICE),
        SERVICE,
        str(tmp_path / "pages"),
        connect=crawler.replay,
    )

    expected = [
        (run_id, page_no + 1)
        for run_id, stop_page in {1: 51, 2: 120, 3: 250}.items()
        for page_no in range(stop_page)
    ]
    assert (
        sorted(
            rows_of(
                crawler.truncate_at_crawl_stop(landed_df).select("run_id", "page_no")
            )
        )
        == expected
    )
    assert rows_of(crawl_outcomes(landed_df)) == rows_of(crawl_outcomes(pages_df))


def test_outcomes_use_latest_attempt_and_respect_page_limit(spark):
    successful_retry = [
        *page_responses(1, None, status=500),
        page_responses(1, LAST)[0] | {"fetch_id": 1_999},
    ]
    failed_retry = [
        *page_responses(2, LAST),
        page_responses(2, None, status=None)[0] | {"fetch_id": 2_999},
    ]
    over_limit = page_responses(3, *[MORE] * 250, "never read")
    outcomes_df = crawl_outcomes(
        create_df(spark, "api_pages", successful_retry + failed_retry + over_limit)
    ).drop("fetch_ids")
    assert rows_of(outcomes_df) == [
        (1, 1, "last", True, 1, 1),
        (2, 1, "http_error", False, 0, 0),
        (3, 250, "cap", True, 250, 250),
    ]


def test_crawler_and_outcomes_agree_on_json_validity_and_stop_page(spark, tmp_path):
    # Deliberately malformed response bodies, plus one with duplicate keys.
    outcomes = {
        '{"results":[{"id":2}],"next":null},"x":1': (1, "undecodable"),
        '{"results":[{"id":3}],"next":"x"}}] <html>': (1, "undecodable"),
        '{"results":[{"id":3}],"next":"x"}] <html>': (1, "undecodable"),
        '{"results":[{"id":3}],"next":"x"},{}': (1, "undecodable"),
        '{"results":[{"id":4,"rating":NaN}],"next":"x"}': (1, "undecodable"),
        '{"results":[{"id":5,"id":6}],"next":null,"next":"x"}': (2, "last"),
    }
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    pages_df = create_df(
        strict_session,
        "api_pages",
        [
            page
            for run_id, text in enumerate(outcomes)
            for page in page_responses(run_id, text, LAST)
        ],
    )
    expected = [(run_id, *outcome) for run_id, outcome in enumerate(outcomes.values())]
    assert (
        rows_of(crawl_outcomes(pages_df).select("run_id", "stop_page", "outcome"))
        == expected
    )

    landed_df = crawl(
        recorded_ranges(pages_df, SERVICE),
        SERVICE,
        str(tmp_path / "pages"),
        connect=crawler.replay,
    )
    assert rows_of(
        crawler.truncate_at_crawl_stop(landed_df).groupBy("run_id").max("page_no")
    ) == [row[:2] for row in expected]
