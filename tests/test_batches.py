"""Memory usage and Arrow batch sizes in Python workers. All pages and feeds are synthetic."""

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.accumulators import AddingAccumulatorParam

from presslake.functions import analysis, batches, markup
from presslake.functions.text import clean
from presslake.plans.collect import discover_candidates
from presslake.queries import collection, pages
from presslake.schemas import INT, STRING, STRING_ARRAY, record
from presslake.session import session_setting
from tests.support import create_df, utc, collect_sorted_values, write_tables

ARTICLES = 400
PAGES_PER_POLL = 50
# About one eighth of the total article text size.
MAX_BUFFERED_BYTES = 1 << 20
HOMEPAGE_URL = "https://news.example/"
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory) -> str:
    def build_page_fetch(n: int) -> dict:
        body = f"<h1>Story {n}</h1><p>{'profit rises ' * 1600}</p>".encode()
        return {
            "fetch_id": n,
            "source": "Wire",
            "url": f"{HOMEPAGE_URL}{n}",
            "fetched_at": utc("2026-02-01"),
            "body": body,
        }

    def build_feed_fetch(poll: int) -> dict:
        page_ids = range(poll * PAGES_PER_POLL, (poll + 1) * PAGES_PER_POLL)
        items = "".join(
            f"<item><title>Story {n}</title><link>{HOMEPAGE_URL}{n}</link></item>"
            for n in page_ids
        )
        fetch = {
            "fetch_id": poll,
            "source": "Wire",
            "polled_at": utc(f"2026-02-{poll + 1:02d}"),
            "kind": "feed",
        }
        return fetch | {"url": f"{HOMEPAGE_URL}rss", "body": f"<rss>{items}</rss>"}

    return write_tables(
        tmp_path_factory.mktemp("long_pages"),
        news_sources=[
            {
                "source": "Wire",
                "country": "US",
                "language": "en",
                "homepage_url": HOMEPAGE_URL,
                "listing_url": HOMEPAGE_URL,
            }
        ],
        index_fetches=map(build_feed_fetch, range(ARTICLES // PAGES_PER_POLL)),
        page_fetches=map(build_page_fetch, range(ARTICLES)),
        seen_urls=[],
    )


@pytest.fixture
def peak_of(spark, monkeypatch):
    """Patch a module's `clean` to track the peak bytes of cleaned text and Arrow results held by any one task."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        addInPlace = staticmethod(max)

    def track_peak_bytes(module, with_arrow: bool = True):
        peak = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
        allocated_bytes = {"text": 0}

        class TrackedStr(str):
            def __del__(self):
                allocated_bytes["text"] -= len(self)

        def tracked_clean(value: str) -> str:
            cleaned = TrackedStr(clean(value))
            arrow_bytes = pa.total_allocated_bytes() if with_arrow else 0
            allocated_bytes["text"] += len(cleaned)
            peak.add(
                allocated_bytes["text"]
                + arrow_bytes
                - allocated_bytes.setdefault("arrow_at_start", arrow_bytes)
            )
            return cleaned

        monkeypatch.setattr(module, "clean", tracked_clean)
        return peak

    return track_peak_bytes


def test_page_parsing_uses_bounded_memory(spark, long_pages_dir, peak_of):
    parsing_peak = peak_of(markup)
    titles = collect_sorted_values(
        pages.page_article_fields(spark, long_pages_dir), "fetch_id", "title"
    )
    assert titles == [(n, f"Story {n}") for n in range(ARTICLES)]
    assert 0 < parsing_peak.value < MAX_BUFFERED_BYTES


def test_batch_collector_uses_bounded_memory(spark, long_pages_dir, peak_of):
    parsing_peak = peak_of(markup)
    analysis_peak = peak_of(analysis)
    events = collect_sorted_values(
        collection.collect_batch_events(spark, long_pages_dir), "url", "title", "tags"
    )
    assert events == sorted(
        (f"{HOMEPAGE_URL}{n}", f"Story {n}", ["profit", "rises", "story"])
        for n in range(ARTICLES)
    )
    assert (
        0 < parsing_peak.value < MAX_BUFFERED_BYTES
        and 0 < analysis_peak.value < MAX_BUFFERED_BYTES
    )


def test_feed_parsing_uses_bounded_python_memory(spark, peak_of):
    parsing_peak = peak_of(markup, with_arrow=False)
    title = "x" * 20_000
    feed = {"body": f"<rss><item><title>{title}</title></item></rss>"}
    feeds = create_df(spark, [feed] * ARTICLES, record(body=STRING)).coalesce(1)
    parsed_feeds = feeds.withColumn(
        "title", markup.parse_rss_items(feeds.body)[0].title
    )
    assert collect_sorted_values(parsed_feeds, "title") == [title] * ARTICLES
    assert 0 < parsing_peak.value < MAX_BUFFERED_BYTES


@pytest.mark.parametrize("apply", [batches.map_values, batches.stream_values])
def test_batch_slicing_keeps_null_empty_and_oversized_values_aligned(spark, apply):
    texts = [
        None,
        "",
        "é" * MAX_BUFFERED_BYTES,
        "a",
        None,
        "b" * 200_000,
        "c" * 200_000,
        None,
    ]
    df = create_df(
        spark,
        [{"n": n, "text": text} for n, text in enumerate(texts)],
        record(n=INT, text=STRING),
    ).coalesce(1)
    result = df.withColumn(
        "pair", apply(lambda text, n: [text, str(n)], STRING_ARRAY, df.text, df.n)
    )
    expected = [
        (n, None if text is None else [text, str(n)]) for n, text in enumerate(texts)
    ]
    assert collect_sorted_values(result, "n", "pair") == expected


def test_scheduled_run_uses_bounded_memory(spark, long_pages_dir, peak_of):
    parsing_peak = peak_of(markup)
    analysis_peak = peak_of(analysis)
    tags = collection.scheduled_end_to_end_run(spark, long_pages_dir).filter(
        "metric_name = 'tag'"
    )
    assert collect_sorted_values(tags, "value", "article_count") == [
        (tag, ARTICLES) for tag in ("profit", "rises", "story")
    ]
    assert (
        0 < parsing_peak.value < MAX_BUFFERED_BYTES
        and 0 < analysis_peak.value < MAX_BUFFERED_BYTES
    )


@pytest.fixture(scope="module")
def backlog_dir(tmp_path_factory) -> str:
    """Write input tables with large pages, each listed in its own large feed."""
    text = "profit rises " * 1600

    def build_page_fetch(n: int) -> dict:
        return {
            "fetch_id": n,
            "url": f"{HOMEPAGE_URL}{n}",
            "body": f"<h1>Story {n}</h1><p>{text}</p>".encode(),
        }

    def build_feed_fetch(n: int) -> dict:
        item = f"<item><title>Story {n}</title><link>{HOMEPAGE_URL}{n}</link><description>{text}</description></item>"
        fetch = {
            "fetch_id": n,
            "source": "Wire",
            "polled_at": utc(f"2026-02-{n // PAGES_PER_POLL + 1:02d}"),
            "kind": "feed",
        }
        return fetch | {"url": f"{HOMEPAGE_URL}rss/{n}", "body": f"<rss>{item}</rss>"}

    return write_tables(
        tmp_path_factory.mktemp("backlog"),
        news_sources=[
            {
                "source": "Wire",
                "country": "US",
                "language": "en",
                "homepage_url": HOMEPAGE_URL,
                "listing_url": HOMEPAGE_URL,
            }
        ],
        index_fetches=map(build_feed_fetch, range(ARTICLES)),
        page_fetches=map(build_page_fetch, range(ARTICLES)),
        seen_urls=[],
    )


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Record the size in bytes of every batch passed to a Python helper, and of each of its slices."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_results = batches._results

    def tracked_results(helper, arrow_type, arrays):
        sizes.add((sum(array.nbytes for array in arrays),))
        return original_results(helper, arrow_type, arrays)

    monkeypatch.setattr(batches, "_results", tracked_results)
    return sizes


def test_scheduled_run_limits_arrow_batch_size_for_backlog(
    spark, backlog_dir, batch_sizes
):
    tags = collection.scheduled_end_to_end_run(spark, backlog_dir).filter(
        "metric_name = 'tag'"
    )
    assert collect_sorted_values(tags, "value", "article_count") == [
        (tag, ARTICLES) for tag in ("profit", "rises", "story")
    ]
    assert max(batch_sizes.value) < MAX_BUFFERED_BYTES
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_batch_collector_limits_arrow_batch_size_for_backlog(
    spark, backlog_dir, batch_sizes
):
    events = collect_sorted_values(
        collection.collect_batch_events(spark, backlog_dir), "url", "title", "tags"
    )
    assert events == sorted(
        (f"{HOMEPAGE_URL}{n}", f"Story {n}", ["profit", "rises", "story"])
        for n in range(ARTICLES)
    )
    assert max(batch_sizes.value) < MAX_BUFFERED_BYTES
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_session_batch_limit_is_not_overridden(spark, backlog_dir, batch_sizes):
    with session_setting(spark, MAX_BATCH_BYTES_KEY, "3m"):
        assert discover_candidates(spark, backlog_dir).count() == ARTICLES
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "3m"
    assert 2 << 20 < max(batch_sizes.value) < 4 << 20
