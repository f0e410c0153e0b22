"""Generate small input tables covering edge cases: nulls, duplicates, ties and malformed documents.

All data is synthetic and for tests only, including the deliberately corrupted text and JSON.
"""

import json
from datetime import timedelta
from random import Random

from presslake.schemas import COUNT_SECTIONS, EVENT_SCHEMA
from tests.support import utc

_START_TIME = utc("2026-02-01T22:00:00")

_WORDS = [
    *"""the and with gain gains GROWTH fall risk weak oil bank said euro dollars us US. U.S. USA_ 2US éUS usé rate
    pétrole ÉCHO déjà ×÷× naïve straße 3.5 it's end. Why? No! ... a.b _ 21st ² ½ سوق 😀 \uffff 𐐀US France,
    &amp; &amp;amp;
    &eacute;t&#xE9; &nbsp; &zzq; &#128; &#0; &#1; &ampere &lt;p&gt; AT&T R&D A.B.C. Inc Inc. Corp Corporation Corps Bank
    Banker Group- Meta Acme ACME Smith-Jones Jane Doe Doe's McCoy X éAcme Acmé""".split(),
    "United States",
    "united  states",
    "Saudi Arabia",
    "central bank",
    "& Co.",
]
_SEPARATORS = [" "] * 12 + [
    "",
    "  ",
    "\n\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\x85",
    "\x1c",
    "\u3000",
    "\u200b",
    "-",
    ". ",
]
_DATES = [
    *(
        None,
        "",
        " ",
        "2026",
        "yesterday",
        "01/02/2026",
        "2026-02-30",
        "2026-13-01T00:00:00Z",
        "2026-02-01T25:00:00Z",
    ),
    *(
        "2026-02-01",
        "2026-02-01T23:30",
        "2026-02-01 23:30:15",
        "2026-02-01T23:30:15Z",
        "2024-02-29T00:00:00.750Z",
    ),
    *(
        "2026-02-02T05:00:15+05:30",
        "2026-02-01T19:30:15-0400",
        "2026-02-01T23:30:15.123456+00:00",
        "1969-12-31T23:59:59.5",
    ),
]
_SITE_DATES = [
    *_DATES,
    *(
        "Sun, 01 Feb 2026 23:30:15 +0000",
        "Mon, 1 Feb 2026 23:30 EST",
        "01 Feb 2026 23:30:15 PDT",
        "1 Feb 2026 23:30:15",
    ),
    *(
        "Sun, 01 Feb 2026 23:30:15 -0000",
        "Sun, 01 Feb 2026 23:30:15 UT",
        "Mon, 30 Feb 2026 10:00:00 GMT",
    ),
    *(
        "\n Sun,&nbsp;01  Feb 2026 23:30:15 +0530 ",
        "2026-02-01T23:30:15&#43;01:00",
        "Sun, 01 Foo 2026 23:30:15 GMT",
    ),
    *(
        "Sun, 01 Feb 2026 24:00:00 GMT",
        "2026-02-01T23:59:60Z",
        "2026-02-01T23:30:15+23:00",
    ),
]
_URL_PATHS = [
    *"""/business/oil-up-2026-02-01/ /business/x-2026-02-30 /BUSINESS/it's-21st-2026-02-02 /business/-2026-02-01
    /business/a-2026-02-01?x=1 /world/a-2026-02-01/ /article/1-été /article/2;v=1 /article/2#top /flash-infos/
    /flash-infos// /flash-infos/a/ /archive/article/7 /article/newsletter /news/ /news/a /news/a/b-c /news/a/b/
    /news/a-b/c-d// /news//a-b /m/articles/a.html /m/articles/a.html;p /tag/oil/ /author/x/ /a%20b%zz?q=é+1&amp;r=[2]#é/
    /news/a/ǆ-ß-中a /""".split(),
    "/news/a b/c d-e",
]
_LABELS = [
    None,
    "",
    " ",
    "unknown",
    "all",
    "Oil Market",
    "oil market",
    "Banking",
    "Écho & Co.",
    "\uffff",
    "😀",
]
_SENTIMENTS = [None, "", "positive", "positive", "negative", "neutral", "Positive"]
_NAMES = [
    None,
    "",
    " ",
    "\t",
    "unknown",
    "Acme Inc",
    "Acme Inc",
    " Acme Inc",
    "acme inc",
    *"ABCDEFGHIJ\uffff😀",
]
_SCORES = [None, 0.0, 1.0, 0.5, 0.125, 0.285, 0.0005, 0.00005, 0.12345, 0.99995, 1e-7]


class _EdgeCaseGenerator(Random):
    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def text(self, max_words: int) -> str:
        return "".join(
            self.some(lambda: self.choice(_WORDS) + self.choice(_SEPARATORS), max_words)
        )

    def odd_text(self, max_words: int) -> str | None:
        return self.rarely(
            [None, "", " \u00a0", "&nbsp;", "x" * 1300, "word " * 400],
            self.text(max_words),
            0.25,
        )

    def names(self) -> list | None:
        return self.rarely([None], self.choices(_NAMES, k=self.randint(0, 5)))

    def stamp(self) -> str | None:
        timestamp = _START_TIME + timedelta(
            hours=3 * self.randint(0, 150), seconds=self.choice([0, 0, 1])
        )
        edge_cases = [
            *_DATES,
            "2025-03-01T00:00:00Z",
            "2025-02-28T23:59:59Z",
            "2026-02-01T23:30:15Z\n",
        ]
        return self.rarely(edge_cases, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", 0.3)

    def sources(self) -> list[dict]:
        rules = [
            ("dated", "dated"),
            ("flash", "post"),
            ("portal", None),
            ("section", "post"),
            (None, "other"),
        ]
        names = ["Daily Wire", "L'Écho & Co.", "__", "Ünï 24", "plain"]
        hosts = [
            "www.wire.example",
            "www.écho.example",
            "money.site.example:8080",
            "uni.example",
            "plain.example",
        ]
        extra_url_lists = [
            None,
            [],
            [None],
            [
                "https://feeds.example/1",
                None,
                "https://feeds.example/2",
                "https://feeds.example/1",
            ],
        ]
        return [
            {
                "source": name,
                "country": self.choice(["US", "MA"]),
                "language": self.choice(["en", "fr"]),
                "homepage_url": f"https://{host}/",
                "listing_url": f"https://{host}/latest",
                "feed_url": self.choice([None, "https://feeds.example/1"]),
                "extra_listing_urls": self.choice(extra_url_lists),
                "extra_feed_urls": self.choice(extra_url_lists),
                "default_author": self.choice([None, "", "The Desk"]),
                "url_rule": url_rule,
                "sitemap_rule": sitemap_rule,
            }
            for name, host, (url_rule, sitemap_rule) in zip(names, hosts, rules)
        ]

    def url(self, base_url: str, cardinality: int = 12) -> str:
        story_id = self.randint(1, cardinality)
        typical_paths = [
            f"/business/story-{story_id}-2026-02-01/",
            f"/news/article/story-{story_id}",
        ]
        return base_url.rstrip("/") + self.rarely(
            _URL_PATHS, self.choice(typical_paths), 0.5 if cardinality < 100 else 0.1
        )

    def xml_text(self, text: str) -> str:
        sanitized = text.replace("\x1c", " ").replace("\uffff", "")
        return self.choice(
            [sanitized.replace("&", "&amp;"), f"<![CDATA[{sanitized}]]>"]
        )

    def feed(self, base_url: str, max_items: int) -> str:
        def make_item() -> str:
            children = [
                f"<title>{self.xml_text(self.text(5))}</title>",
                f"<link> {self.xml_text(self.url(base_url, max_items))}</link>",
                f"<pubDate>{self.xml_text(self.choice(_SITE_DATES) or '')}</pubDate>",
                *self.sample(
                    [
                        "<m:title>other</m:title>",
                        "<title>second</title>",
                        "<link/>",
                        "<!-- note -->",
                    ],
                    1,
                ),
            ]
            self.shuffle(children)
            return self.rarely(
                ["<m:item><title>a</title><link>b</link></m:item>"],
                f"<item>{''.join(children)}</item>",
            )

        xml_declaration = self.choice(
            [
                '<?xml version="1.0" encoding="UTF-8"?>',
                '<?xml version="1.0" encoding="ISO-8859-1"?>',
                "",
            ]
        )
        return f'{xml_declaration}<rss xmlns:m="urn:m"><channel>{"".join(self.some(make_item, max_items))}</channel></rss>'

    def listing(self, base_url: str, max_items: int) -> str:
        def make_link() -> str:
            path = self.url("", max_items)
            href_variants = [
                path,
                path[1:],
                f"../x/..{path}",
                f"//other.example{path}",
                base_url.replace("www.", "") + path[1:],
            ]
            href = self.rarely(
                ["", "#", "mailto:a@b.example", "http://[broken/"],
                self.choice([*href_variants, *[path] * 5]),
            )
            text = self.text(4)
            edge_cases = [
                f"<A HREF='{href.replace("'", '')}'><b>{text}</b>more<img alt='a > b'></A >",
                f"<a class=x href={href.replace(' ', '')}>{text}<!-- c -->1 < 2</a>",
                f'<a href="{href}">{text}',
                f'<a href="{href}"><a name=n>{text}</a></a>',
                f'<a href="/first" href="{href}"></a>',
                f'<!-- <a href="{href}">x</a> -->',
                f'<script>"<a href="{href}">x</a>"</script><style>a > b {{}}</style>',
            ]
            return self.rarely(edge_cases, f'<li><a href="{href}">{text}</a></li>', 0.4)

        return f"<!DOCTYPE html><body>{''.join(self.some(make_link, max_items))}</body>"

    def sitemap(self, element: str, urls: list[str]) -> str:
        def make_entry(url: str) -> str:
            loc = f"<loc>{url}</loc>"
            lastmod = f"<lastmod>{self.choice(_SITE_DATES) or ''}</lastmod>"
            edge_cases = [
                loc,
                lastmod + loc,
                f"<loc>\n{url}</loc>{lastmod}",
                f"<loc> {url}&nbsp;</loc>{lastmod}",
            ]
            return f"<{element}>{self.rarely(edge_cases, f'\n {loc}\n {lastmod}', 0.2)}</{element}>"

        return self.choice(["\n", ""]).join(map(make_entry, urls))

    def index_fetches(self, sources: list[dict]) -> list[dict]:
        rows = []
        for source in [
            *sources,
            {"source": "unlisted", "homepage_url": "https://unlisted.example/"},
        ]:
            base_url = source["homepage_url"]
            for poll_index, (max_items, max_sitemap_urls) in enumerate(
                [(0, 40), (5, 6), (12, 3), (30, 12), (self.choice([8, 260]), 3)]
            ):
                sitemap_urls = [
                    f"{base_url}{self.rarely(['page'], 'post')}-sitemap{self.randint(1, 20)}.xml"
                    for _ in range(18)
                ]
                documents = [
                    *self.some(
                        lambda: (
                            "feed",
                            "https://feeds.example/1",
                            self.feed(base_url, max_items),
                        ),
                        2,
                    ),
                    *self.some(
                        lambda: (
                            "listing",
                            f"{base_url}latest",
                            self.listing(base_url, max_items),
                        ),
                        2,
                    ),
                    *(
                        (
                            "sitemap_index",
                            base_url,
                            self.sitemap("sitemap", self.sample(sitemap_urls, 17)),
                        )
                        for _ in range(2)
                    ),
                ]
                for url in sitemap_urls:
                    page_urls = self.some(
                        lambda: self.url(base_url, 3 * max_sitemap_urls),
                        max_sitemap_urls,
                    )
                    documents.append(("sitemap", url, self.sitemap("url", page_urls)))
                for kind, url, body in documents:
                    poll_fields = {
                        "source": source["source"],
                        "polled_at": _START_TIME
                        + timedelta(hours=poll_index, microseconds=poll_index),
                    }
                    rows.append(
                        poll_fields
                        | {
                            "kind": kind,
                            "url": url,
                            "body": self.rarely([None, "", body[:-25]], body),
                        }
                    )
        return self.with_ids(rows, "fetch_id")

    def with_ids(self, rows: list[dict], id_column: str) -> list[dict]:
        return [
            row | {id_column: row_id}
            for row, row_id in zip(
                rows, self.sample(range(-10, 3 * len(rows)), len(rows))
            )
        ]

    def json_ld(self) -> str:
        def make_value() -> object:
            edge_cases = [
                None,
                7,
                {},
                {"name": self.text(2), "headline": "H"},
                {"name": 1},
                [self.text(2), [{"name": "N"}], 3],
            ]
            return self.rarely(edge_cases, self.text(4), 0.5)

        node_type = self.choice(
            [
                "NewsArticle",
                "article",
                ["Thing", 1, "TechArticle"],
                "WebSite",
                None,
                {"a": "Article"},
            ]
        )
        node = {
            name: make_value()
            for name in self.sample(
                ["headline", "description", "author", "articleSection"], 3
            )
        }
        node |= {"@type": node_type, "datePublished": self.choice(_SITE_DATES)}
        payload = json.dumps(
            self.choice(
                [
                    node,
                    [1, node],
                    {"@graph": [None, node]},
                    node | {"@graph": []},
                    [[node]],
                ]
            )
        )
        return self.rarely([payload[:-3], " ", "null"], f"\n{payload} ", 0.2)

    def page(self) -> str:
        duplicate_text = self.text(15)
        meta_names = [
            "og:title",
            "OG:Description",
            "og:description",
            "author",
            "article:section",
            "",
        ]

        def make_element() -> str:
            text = self.text(25)
            return self.choice(
                [
                    f"<p>{self.text(120)}</p>",
                    f"<P class=a>{text}<b>bold</b>{self.text(20)}<br>{self.text(3)}<!-- c -->rest</P>",
                    f"<p>{self.choice([duplicate_text, duplicate_text.upper()])}</p>",
                    f"<p>{text}<span/>after</br>break</div>outside",
                    f"<{(heading := self.choice(['h1', 'h2', 'title']))}>{self.text(4)}</{heading}>",
                    f'<meta {self.choice(["name", "property"])}="{self.choice(meta_names)}" content="{self.text(3)}">',
                    f'<META property="" NAME=article:published_time content="{self.choice(_SITE_DATES) or ""}" />',
                    f'<script type="application/ld+json">{self.json_ld()}</script>',
                    "<script>var p = '<p>advert</p>';</script>",
                ]
            )

        charset_tag = self.choice(
            [
                "",
                '<meta charset="UTF-8">',
                "<meta charset=iso-8859-15>",
                "<meta charset='nope'>",
            ]
        )
        return f"<html>{charset_tag}{''.join(self.some(make_element, 12))}</html>"

    def page_fetches(self, sources: list[dict]) -> list[dict]:
        def make_fetch() -> dict:
            source, page = self.choice(sources), self.page()
            edge_case_bodies = [
                None,
                b"",
                page.encode("cp1252", "ignore"),
                page.encode().decode("latin-1").encode(),
            ]
            edge_case_urls = [
                "",
                " HTTP://Ünï.example/a b ",
                "https://a..example/",
                "/relative?#",
                "https://x.example",
            ]
            return {
                "source": self.rarely(["unlisted"], source["source"]),
                "url": self.rarely(
                    edge_case_urls, self.url(source["homepage_url"]), 0.05
                ),
                "fetched_at": _START_TIME,
                "header_charset": self.choice(
                    [None, "", "UTF-8", "windows-1252", "ascii", "nope"]
                ),
                "body": self.rarely(
                    [*edge_case_bodies, page.encode() + b"\x81\xff"], page.encode(), 0.4
                ),
            }

        return self.with_ids([make_fetch() for _ in range(300)], "fetch_id")

    def article_texts(self, sources: list[dict]) -> list[dict]:
        def make_article_text() -> dict:
            source = self.choice(sources)
            return {
                "source": self.rarely(["unlisted"], source["source"]),
                "url": self.rarely(["", " "], self.url(source["homepage_url"])),
                "scraped_at": _START_TIME + timedelta(seconds=self.random() * 20_000),
                "title": self.odd_text(6),
                "subtitle": self.odd_text(10),
                "author": self.choice([None, "", " ", "Jane Doe"]),
                "category": self.choice(_LABELS),
                "published_text": self.choice(_SITE_DATES),
                "content": self.odd_text(self.choice([20, 400])),
                "fetch_error": self.rarely(["", "timed out"], None),
                "editor_topic": self.choice(_LABELS),
                "editor_tone": self.choice(_SENTIMENTS),
                "editor_false": self.choice([None, True, False]),
            }

        return self.with_ids([make_article_text() for _ in range(250)], "text_id")

    def article(self) -> dict:
        return {
            **{
                name: self.choice(_LABELS)
                for name in (
                    "source",
                    "source_country",
                    "ingestion_mode",
                    "topic",
                    "language",
                )
            },
            **{
                name: self.names()
                for name in ("tags", *EVENT_SCHEMA["entities"].dataType.names)
            },
            "article_id": self.rarely(
                [None, "", " ", "ID1", "hot", "hot", "hot"],
                f"id{self.randint(1, 150)}",
                0.3,
            ),
            "url": self.rarely(
                [None, "", " "], f"https://news.example/{self.randint(1, 150)}"
            ),
            "title": self.rarely(
                [None, "", " ", " OIL 1 ", "\tOil 1"], f"Oil {self.randint(1, 150)}"
            ),
            "content": self.choice([None, "", 'é😀\n"\\u0041', "other"]),
            "scraping_timestamp": self.stamp(),
            "publication_timestamp": self.stamp(),
            "sentiment": self.choice(_SENTIMENTS),
            "sentiment_score": self.choice([*_SCORES, -1.0, -0.00005, -0.375]),
            "importance_score": self.choice([*_SCORES, -0.5]),
            "quality_score": self.choice(_SCORES),
            "content_length": self.choice([None, 0, 7, 2**31 - 1]),
            "keyword_frequency": self.rarely(
                [None],
                {
                    word: self.choice([None, -3, 0, 1, 2, 900])
                    for word in self.sample("abcdefgé ", 3)
                },
            ),
            "is_valid": self.choice([True, True, True, False, None]),
            "missing_fields": self.choice(
                [None, [], [None], ["content", "content"], ["fetch_error", None]]
            ),
            "retention_policy": self.rarely(
                [None, "0_days", "99999_days", "000001_days", "٣_days", "1_day"],
                "365_days",
                0.4,
            ),
        }

    def event_json(self) -> str:
        article = self.article()
        mistyped_values = [
            None,
            7,
            2**31,
            1.5,
            "7",
            "true",
            True,
            [],
            [1, "a", None, ["b"]],
            {},
            {"a": "1", "b": 2, "c": 1.5},
        ]
        groups = {
            group.name: self.rarely(
                mistyped_values,
                {
                    name: self.rarely(mistyped_values, article.get(name))
                    for name in group.dataType.names
                },
                0.04,
            )
            for group in EVENT_SCHEMA
        }
        payload = json.dumps(
            groups | {"extra": [1.10, "é"]}, ensure_ascii=self.random() < 0.5
        )
        edge_cases = [
            "",
            " \t",
            payload[:-9],
            payload + payload,
            f"{payload} x",
            f"{payload},1",
            f"[{payload}]",
            f" {payload}\r",
            "null",
            "7",
            '"a"',
            "{}",
        ]
        return self.rarely([*edge_cases, "{'metadata': {}}"], payload, 0.2)

    def news_messages(self) -> list[dict]:
        rows = [
            {
                "topic": self.rarely(["news-replay"], "news-raw"),
                "partition_no": index % 3,
                "offset_no": index // 3 * 2,
                "sent_at": _START_TIME + timedelta(seconds=self.randint(0, 40)),
                "message_key": self.choice([None, "key"]),
                "message_value": self.rarely(
                    [None, b'"\xff"', b'"\xed\xa0\x80"'],
                    self.event_json().encode(),
                    0.05,
                ),
            }
            for index in range(400)
        ]
        return rows + self.sample(rows, 60)

    def bronze_lines(self) -> list[dict]:
        object_names = [
            "b/2026/02/01/a.jsonl",
            "b/2026/02/01/B.jsonl",
            "b/é.jsonl",
            "b/0.jsonl.tmp",
            "b/1.JSONL",
        ]
        return self.with_ids(
            [
                {"object_name": self.choice(object_names), "line": self.event_json()}
                for _ in range(400)
            ],
            "line_no",
        )

    def silver_articles(self) -> list[dict]:
        rows = [
            self.article()
            | {"silver_object": self.choice(["s/a", "s/B", "s/\uffff", "s/😀"])}
            for _ in range(500)
        ]
        return self.with_ids(rows, "line_no")

    def snapshot(self) -> dict:
        def make_count() -> int | None:
            return self.rarely(
                [-1], self.choice([None, 0, 1, 1, 2, 3, 32, 10**12]), 0.004
            )

        def make_score() -> float | None:
            return self.rarely([-1.5, 1.00001, -0.005], self.choice(_SCORES), 0.03)

        def make_entries(factory) -> list | None:
            return self.rarely(
                [None], self.some(lambda: self.rarely([None], factory(), 0.05), 3)
            )

        def make_source_sentiment() -> dict:
            sentiment_score = self.rarely([-0.0005, -0.12345, -1.0], make_score())
            return {
                "source": self.choice(_LABELS),
                "average_sentiment_score": sentiment_score,
                "article_count": make_count(),
            }

        def make_latest_article() -> dict:
            url = self.choice(
                [None, "", "http://a", "https://a", "HTTP://a", "ftp://a"]
            )
            return self.article() | {
                "url": url,
                "publication_timestamp": self.choice(_DATES),
                "quality_score": make_score(),
            }

        metric_values = [*_LABELS, "en", "fr"]
        return {
            "delivered_at": _START_TIME + timedelta(hours=3 * self.randint(0, 150)),
            "generated_at": self.stamp(),
            "engine": self.choice([None, "", "spark"]),
            "record_count": make_count(),
            "average_quality_score": make_score(),
            **{
                name: make_entries(
                    lambda: {"value": self.choice(metric_values), "count": make_count()}
                )
                for name in COUNT_SECTIONS
            },
            "average_sentiment_by_source": make_entries(make_source_sentiment),
            "latest_articles": make_entries(make_latest_article),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    sources = generator.sources()
    return {
        "news_sources": sources,
        "index_fetches": generator.index_fetches(sources),
        "page_fetches": generator.page_fetches(sources),
        "seen_urls": [
            {"url": url}
            for url in sorted(
                {generator.url(source["homepage_url"]) for source in sources * 4}
            )
        ],
        "article_texts": generator.article_texts(sources),
        "news_messages": generator.news_messages(),
        "bronze_lines": generator.bronze_lines(),
        "silver_articles": generator.silver_articles(),
        "gold_snapshots": generator.with_ids(
            [generator.snapshot() for _ in range(200)], "delivery_id"
        ),
    }
