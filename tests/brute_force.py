"""Brute-force Python reference implementations of the queries that can't be expressed in SQL.

Each public function takes all input tables as lists of rows and returns the expected rows for the query of the
same name. They share no logic with the library: HTML is parsed with the standard library parser, and entity
names are found by exhaustive substring search.
"""

import html
import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from email.utils import parsedate_to_datetime
from fractions import Fraction
from functools import cache
from hashlib import sha1
from html.parser import HTMLParser
from itertools import groupby, permutations
from urllib.parse import quote, urljoin, urlparse, urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from presslake import lexicon
from presslake.schemas import EVENT_SCHEMA

_VOID = "area base br col embed hr img input link meta param source track wbr".split()
_ENDS_IN_DATE = re.compile(r"-(\d{4}-\d\d-\d\d)/?\Z")


def _select_fields(row: dict, names: str) -> dict:
    return {name: row[name] for name in names.split()}


def _clean_text(text: str | None) -> str:
    return " ".join(
        "".join(chars)
        for is_space, chars in groupby(html.unescape(text or ""), str.isspace)
        if not is_space
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    for parse in (parsedate_to_datetime, datetime.fromisoformat):
        try:
            timestamp = parse(_clean_text(text))
        except ValueError:
            continue
        return timestamp.replace(
            tzinfo=timestamp.tzinfo or UTC, microsecond=0
        ).astimezone(UTC)
    return None


def _format_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def _is_word_character(character: str) -> bool:
    return character.isalnum() or character == "_"


def _build_summary(*choices: str | None) -> str:
    text = next(filter(None, map(_clean_text, choices)), "")
    sentence_ends = [
        i for i in range(1, len(text)) if text[i] == " " and text[i - 1] in ".!?"
    ]
    return text[: min([*sentence_ends[1:2], 500])]


def _build_excerpt_fields(content: str | None) -> dict:
    full_text = excerpt = _clean_text(content)
    if len(full_text) > 1200:
        prefix = full_text[:1200].removesuffix(" ")
        sentence_ends = [i for i in range(660, len(prefix)) if prefix[i] in ".!?"]
        excerpt = (
            prefix[: sentence_ends[-1] + 1]
            if sentence_ends
            else prefix.rsplit(" ", 1)[0] + "..."
        )
    word_count = sum(is_word for is_word, _ in groupby(excerpt, _is_word_character))
    minutes = word_count and (round(Fraction(word_count, 220)) or 1)
    return {
        "excerpt": excerpt,
        "was_cut": len(full_text) > 1200,
        "word_count": word_count,
        "reading_time_minutes": minutes,
    }


def _concat_text_fields(row: dict) -> str:
    return " ".join(row[name] or "" for name in ("title", "subtitle", "content"))


def _tokens(text: str, min_length: int) -> list[str]:
    normalized = "".join(
        char if "a" <= char <= "z" or "À" <= char <= "ÿ" else " "
        for char in text.lower()
    )
    return [word for word in normalized.split() if len(word) >= min_length]


def _rank_keywords(text: str, min_length: int) -> list[tuple[str, int]]:
    words = _tokens(text, min_length)
    word_counts = [
        (word, words.count(word))
        for word in dict.fromkeys(words)
        if word not in lexicon.STOPWORDS
    ]
    return sorted(word_counts, key=lambda pair: -pair[1])


def _topic(text: str) -> str:
    best_topic = "Business"
    max_matches = 0
    lower_text = text.lower()
    for topic, keywords in lexicon.TOPIC_KEYWORDS.items():
        if (
            match_count := len(list(filter(lower_text.__contains__, keywords)))
        ) > max_matches:
            best_topic, max_matches = topic, match_count
    return best_topic


def _extract_names(text: str, pattern: str, max_words: int) -> set[str]:
    starts = [
        i
        for i, char in enumerate(text)
        if "A" <= char <= "Z" and not _is_word_character(text[i - 1 : i])
    ]
    window_regex = re.compile(rf"(\S+\s*){{1,{max_words}}}")
    name_regex = re.compile(pattern)
    names, last_end = set(), 0
    for start in starts:
        for end in range(window_regex.match(text, start).end(), start, -1):
            if (
                start >= last_end
                and not _is_word_character(text[end : end + 1])
                and name_regex.fullmatch(text, start, end)
            ):
                names.add(text[start:end])
                last_end = end
    return names


def _extract_companies(text: str) -> list[str]:
    return sorted(
        _extract_names(
            text,
            rf"([A-Z][-.&a-zA-Z]+\s+){{1,4}}({'|'.join(lexicon.COMPANY_SUFFIXES)})",
            5,
        )
    )[:20]


def _extract_people(text: str) -> list[str]:
    names = _extract_names(text, r"([A-Z][a-z]+\s+){1,2}[A-Z][a-z]+", 3) - {
        "United States",
        "Saudi Arabia",
    }
    return sorted(
        name
        for name in names
        if not re.search("|".join(lexicon.COMPANY_SUFFIXES), name)
    )[:20]


def _match_terms(text: str, terms: list[str]) -> list[str]:
    return [
        term
        for term in sorted(terms)
        if re.search(rf"(?<!\w){term}(?!\w)", text, re.IGNORECASE)
    ]


def _assess_quality(fetch_failed: bool, **required: str | None) -> dict:
    missing = sorted(
        [name for name, value in required.items() if not value]
        + ["fetch_error"] * fetch_failed
    )
    length = len(required["content"] or "")
    score = round(
        Fraction(3 * (5 - len(missing)), 25) + Fraction(min(length, 1500), 3750), 2
    )
    return {
        "missing_fields": missing,
        "is_valid": not missing,
        "content_length": length,
        "quality_score": float(score),
    }


def _build_event(
    article: dict, source: dict, scraped_at: datetime, mode: str, fetch_failed: bool
) -> dict:
    """Build a flat dict of all event fields from an article."""
    text = _concat_text_fields(article)
    excerpt_fields = _build_excerpt_fields(article["content"])
    words = _tokens(text, 3)
    n_positive, n_negative = (
        sum(map(words.count, terms))
        for terms in (lexicon.POSITIVE_WORDS, lexicon.NEGATIVE_WORDS)
    )
    sentiment_pct = round(
        Fraction(100 * (n_positive - n_negative), max(n_positive + n_negative, 1))
    )
    slug = "_".join(re.findall("[a-z0-9]+", source["source"].lower()))
    article_id = "_".join(
        [
            slug,
            scraped_at.strftime("%Y%m%d"),
            sha1(article["url"].encode()).hexdigest()[:6],
        ]
    )
    quality = _assess_quality(
        fetch_failed,
        content=excerpt_fields["excerpt"],
        **_select_fields(article, "title url publication_timestamp"),
    )
    return {
        **article,
        **quality,
        **_select_fields(source, "source language"),
        "article_id": article_id,
        "source_country": source["country"],
        "source_type": "financial_news",
        "scraping_timestamp": _format_timestamp(scraped_at),
        "ingestion_mode": mode,
        "pipeline_version": "v1.2",
        "collector_node": "scraper-node-01",
        "author": article["author"] or source["default_author"] or source["source"],
        "content": excerpt_fields["excerpt"],
        "reading_time_minutes": excerpt_fields["reading_time_minutes"],
        "countries_mentioned": _match_terms(text, lexicon.COUNTRIES),
        "companies_mentioned": _extract_companies(text),
        "currencies_mentioned": _match_terms(text, lexicon.CURRENCIES),
        "people_mentioned": _extract_people(text),
        "sentiment": ["neutral", "positive", "negative"][
            (sentiment_pct > 15) - (sentiment_pct < -15)
        ],
        "sentiment_score": sentiment_pct / 100,
        "topic": _topic(text),
        "keyword_frequency": _rank_keywords(text, 3)[:15],
        "importance_score": min(
            round(Fraction(300 + len(words) + 60 * (n_positive + n_negative), 12)), 100
        )
        / 100,
        "duplicate_score": 0.0,
        "raw_storage_path": scraped_at.strftime(
            f"/bronze/{slug}/%Y/%m/%d/%H/{article_id}.json"
        ),
        "silver_processed": quality["is_valid"],
        "gold_aggregated": False,
        "lineage_id": f"lineage_{sha1(article_id.encode()).hexdigest():.12}",
        "retention_policy": "365_days",
    }


def _map_article_texts(tables: dict, transform) -> list[dict]:
    return [
        {"text_id": row["text_id"], **transform(row)} for row in tables["article_texts"]
    ]


def clean_texts(tables):
    return _map_article_texts(
        tables,
        lambda row: {
            name: _clean_text(row[name]) for name in ("title", "subtitle", "content")
        },
    )


def publication_dates(tables):
    parsed_rows = _map_article_texts(
        tables, lambda row: {"published_at": _parse_timestamp(row["published_text"])}
    )
    return [
        row | {"publication_timestamp": _format_timestamp(row["published_at"])}
        for row in parsed_rows
    ]


def article_summaries(tables):
    return _map_article_texts(
        tables,
        lambda row: {
            "summary": _build_summary(row["content"], row["subtitle"], row["title"])
        },
    )


def content_excerpts(tables):
    return _map_article_texts(tables, lambda row: _build_excerpt_fields(row["content"]))


def company_mentions(tables):
    return _map_article_texts(
        tables,
        lambda row: {
            "companies_mentioned": _extract_companies(_concat_text_fields(row))
        },
    )


def people_mentions(tables):
    return _map_article_texts(
        tables,
        lambda row: {"people_mentioned": _extract_people(_concat_text_fields(row))},
    )


def record_quality(tables):
    def assess_row(row):
        published = _format_timestamp(_parse_timestamp(row["published_text"]))
        return _assess_quality(
            bool(row["fetch_error"]),
            publication_timestamp=published,
            **_select_fields(row, "title url content"),
        )

    return _map_article_texts(tables, assess_row)


def _index_sources_by_name(tables: dict) -> dict[str, dict]:
    return {row["source"]: row for row in tables["news_sources"]}


def enrich_to_events(tables):
    sources = _index_sources_by_name(tables)
    for row, cleaned in zip(tables["article_texts"], clean_texts(tables)):
        if row["source"] in sources:
            article = row | cleaned
            article["publication_timestamp"] = _format_timestamp(
                _parse_timestamp(row["published_text"])
            )
            article["category"] = row["category"] or _topic(
                f"{cleaned['title']} {cleaned['subtitle']}"
            )
            article["tags"] = [
                word for word, _ in _rank_keywords(_concat_text_fields(cleaned), 4)[:8]
            ]
            article["summary"] = _build_summary(
                cleaned["content"], cleaned["subtitle"], cleaned["title"]
            )
            flat_event = _build_event(
                article,
                sources[row["source"]],
                row["scraped_at"],
                "batch",
                bool(row["fetch_error"]),
            )
            structs = {
                field.name: {name: flat_event[name] for name in field.dataType.names}
                for field in EVENT_SCHEMA
            }
            yield {"text_id": row["text_id"], **structs}


def _map_page_urls(tables: dict, transform) -> list[dict]:
    return [
        {"fetch_id": row["fetch_id"], **transform(row["url"])}
        for row in tables["page_fetches"]
    ]


def url_normalize(tables):
    def normalize(url):
        try:
            scheme, host, *components = urlparse(html.unescape(_clean_text(url)))
            normalized = (scheme and f"{scheme}:") + (
                host and f"//{host.encode('idna').decode()}"
            )
        except ValueError:
            return None
        for separator, component, safe_chars in zip(
            ["", ";", "?", "#"], components, ["/:%", "", "=&?/%:+,", ""]
        ):
            normalized += component and separator + quote(component, safe_chars)
        return normalized

    return _map_page_urls(tables, lambda url: {"normalized_url": normalize(url)})


def _parse_url_metadata(url: str) -> dict:
    slug = _ENDS_IN_DATE.sub("", urlparse(url).path.rstrip("/").rpartition("/")[2])
    try:
        timestamp = f"{date.fromisoformat(_ENDS_IN_DATE.search(url)[1])}T00:00:00Z"
    except (TypeError, ValueError):
        timestamp = None
    return {
        "title": _clean_text(" ".join(slug.split("-")).title()),
        "publication_timestamp": timestamp,
    }


def url_title_and_date(tables):
    return _map_page_urls(tables, _parse_url_metadata)


@cache
def _tokenize_html(page: str) -> list[tuple[str, str, dict]]:
    """Tokenize HTML into ('open' | 'close' | 'empty' | 'text', tag name or text, attributes) in document order."""
    tokens, parser = [], HTMLParser()
    parser.handle_starttag = lambda tag, attrs: tokens.append(
        ("empty" if tag in _VOID else "open", tag, dict(attrs))
    )
    parser.handle_startendtag = lambda tag, attrs: tokens.append(
        ("empty", tag, dict(attrs))
    )
    parser.handle_endtag = lambda tag: tokens.append(
        ("empty", "", {}) if tag in _VOID else ("close", tag, {})
    )
    parser.handle_comment = parser.handle_decl = parser.handle_pi = (
        lambda _: tokens.append(("empty", "", {}))
    )
    parser.handle_data = lambda text: tokens.append(("text", text, {}))
    parser.feed(page)
    parser.close()
    groups = [
        (kind, list(group)) for kind, group in groupby(tokens, lambda token: token[0])
    ]
    merged = (
        (
            [("text", "".join(token[1] for token in group), {})]
            if kind == "text"
            else group
        )
        for kind, group in groups
    )
    return [token for group in merged for token in group]


def _decode_page(page: dict) -> dict:
    body = page["body"]
    header_charset = (page["header_charset"] or "").lower()
    declared_charsets = re.findall(
        r"""charset=['"]?([a-z0-9_.-]+)""", body[:4096].decode("latin-1").lower()
    )
    attempts = [
        (charset, "strict")
        for charset in [
            "utf-8",
            *declared_charsets[:1],
            header_charset,
            "windows-1252",
            "iso-8859-1",
        ]
    ]
    for charset, errors in [
        *attempts,
        (header_charset, "replace"),
        ("utf-8", "replace"),
    ]:
        try:
            text = body.decode(charset, errors)
        except (LookupError, ValueError):
            continue
        if errors == "replace" or not re.search("Ã|â€", text):
            return {
                "charset": charset,
                "used_fallback": errors == "replace",
                "page_text": text,
            }


def _extract_html_fields(page: dict) -> dict:
    texts_by_tag = defaultdict(list)
    meta = {}
    stack = []
    for kind, value, attributes in _tokenize_html(_decode_page(page)["page_text"]):
        if kind == "text" and stack:
            texts_by_tag[stack[-1]].append(value)
        elif kind == "open":
            stack.append(
                "json-ld"
                if (value, attributes.get("type")) == ("script", "application/ld+json")
                else value
            )
        elif kind == "close":
            stack = stack[:-1]
        elif (kind, value) == ("empty", "meta") and attributes.get("content"):
            if name := attributes.get("property") or attributes.get("name"):
                meta[name.lower()] = _clean_text(attributes["content"])
    return {
        **{
            name: _clean_text(" ".join(texts_by_tag[name]))
            for name in ("title", "h1", "h2")
        },
        "paragraphs": [
            _clean_text(text) for text in texts_by_tag["p"] if _clean_text(text)
        ],
        "meta": list(meta.items()),
        "json_ld_blocks": [
            block.strip() for block in texts_by_tag["json-ld"] if block.strip()
        ],
    }


def _parse_json_ld(blocks: list[str]) -> dict:
    def ensure_list(value):
        return value if type(value) is list else [value]

    def extract_text(value):
        if type(value) is list:
            return ", ".join(text for text in map(extract_text, value) if text)
        choices = (
            [value.get("name"), value.get("headline")]
            if type(value) is dict
            else [value]
        )
        return _clean_text(
            next((text for text in choices if text and type(text) is str), "")
        )

    nodes = []
    for block in blocks:
        try:
            roots = [
                root for root in ensure_list(json.loads(block)) if type(root) is dict
            ]
        except ValueError:
            roots = []
        nodes += [
            node
            for root in roots
            for node in (root["@graph"] if type(root.get("@graph")) is list else [root])
        ]
    typed_nodes = [
        (node, node_type)
        for node in nodes
        if type(node) is dict
        for node_type in ensure_list(node.get("@type"))
    ]
    node = next(
        (
            node
            for node, node_type in typed_nodes
            if type(node_type) is str and "article" in node_type.lower()
        ),
        {},
    )
    names = ("headline", "description", "author", "date_published", "article_section")
    properties = (
        "headline",
        "description",
        "author",
        "datePublished",
        "articleSection",
    )
    return {
        "has_node": bool(node),
        **{name: extract_text(node.get(key)) for name, key in zip(names, properties)},
    }


def _extract_article(page: dict, fallback_title: str = "") -> dict:
    html_fields = _extract_html_fields(page)
    json_ld, meta = _parse_json_ld(html_fields["json_ld_blocks"]), defaultdict(
        str, html_fields["meta"]
    )
    json_ld |= {
        name: _clean_text(json_ld[name])
        for name in ("headline", "description", "article_section")
    }
    title = (
        json_ld["headline"] or meta["og:title"] or html_fields["h1"] or fallback_title
    )
    subtitle = json_ld["description"] or meta["og:description"] or html_fields["h2"]
    unique_paragraphs = {}
    for paragraph in html_fields["paragraphs"]:
        if paragraph[40:]:
            unique_paragraphs.setdefault(paragraph.lower(), paragraph)
    contents = {
        "paragraphs": "\n\n".join(unique_paragraphs.values()),
        "description": meta["og:description"],
        "subtitle": subtitle,
    }
    content_source = next(filter(contents.get, contents), "none")
    return {
        "title": title,
        "subtitle": subtitle,
        "author": json_ld["author"] or meta["author"],
        "publication_timestamp": _format_timestamp(
            _parse_timestamp(json_ld["date_published"])
            or _parse_timestamp(meta["article:published_time"])
        ),
        "category": json_ld["article_section"]
        or meta["article:section"]
        or _topic(f"{title} {subtitle}"),
        "tags": [
            word
            for word, _ in _rank_keywords(
                " ".join([title, subtitle, *html_fields["paragraphs"]]), 4
            )[:8]
        ],
        "paragraph_count": len(unique_paragraphs),
        "content": contents.get(content_source, ""),
        "content_from": content_source,
    }


def _map_pages(tables: dict, transform) -> list[dict]:
    return [
        {"fetch_id": row["fetch_id"], **transform(row)}
        for row in tables["page_fetches"]
        if row["body"] is not None
    ]


def page_charset_decode(tables):
    return _map_pages(tables, _decode_page)


def page_html_fields(tables):
    return _map_pages(tables, _extract_html_fields)


def page_json_ld(tables):
    return _map_pages(
        tables,
        lambda page: _parse_json_ld(_extract_html_fields(page)["json_ld_blocks"]),
    )


def page_article_fields(tables):
    default_authors = {
        name: source["default_author"]
        for name, source in _index_sources_by_name(tables).items()
    }

    def extract_fields(page):
        fields = _select_fields(
            _extract_article(page),
            "title subtitle author publication_timestamp category",
        )
        return fields | {
            "author": fields["author"]
            or default_authors.get(page["source"])
            or page["source"]
        }

    return _map_pages(tables, extract_fields)


def page_content(tables):
    return _map_pages(
        tables,
        lambda page: _select_fields(
            _extract_article(page), "paragraph_count content content_from"
        ),
    )


def _filter_successful_fetches(fetches: list[dict], kind: str) -> list[dict]:
    successful = [
        row for row in fetches if row["kind"] == kind and row["body"] is not None
    ]
    return sorted(successful, key=lambda row: row["fetch_id"])


def _add_positions(items: list[dict], **common_fields: object) -> list[dict]:
    return [
        {**common_fields, "position": position, **item}
        for position, item in enumerate(items, 1)
    ]


def _deduplicate_by_url(items: list[dict]) -> list[dict]:
    urls = [item["url"] for item in items]
    return [item for i, item in enumerate(items) if urls.index(item["url"]) == i]


def _parse_feed_items(feed: str) -> list[dict]:
    def get_child_text(item, name):
        children = [
            child
            for child in item.childNodes
            if child.nodeName == name and not child.namespaceURI
        ]
        nodes = children[0].childNodes if children else []
        return "".join(node.data for node in nodes if isinstance(node, minidom.Text))

    try:
        root = minidom.parseString(feed).documentElement
    except ExpatError:
        return []
    items = [
        {
            "title": _clean_text(get_child_text(item, "title")),
            "url": _clean_text(get_child_text(item, "link")),
            "publication_timestamp": _format_timestamp(
                _parse_timestamp(get_child_text(item, "pubDate"))
            ),
        }
        for item in root.getElementsByTagNameNS(None, "item")
    ]
    return [item for item in items if item["title"] and item["url"]]


def feed_items(tables):
    for feed in _filter_successful_fetches(tables["index_fetches"], "feed"):
        yield from _add_positions(
            _parse_feed_items(feed["body"])[:100],
            **_select_fields(feed, "fetch_id source"),
        )


def _extract_anchors(page: str) -> list[dict]:
    tokens = _tokenize_html(page)
    anchor_tags = [
        (i, attributes.get("href"))
        for i, (kind, name, attributes) in enumerate(tokens)
        if name == "a" and (kind == "close" or attributes.get("href"))
    ]
    return [
        {
            "href": href,
            "anchor_text": _clean_text(
                " ".join(text for kind, text, _ in tokens[start:end] if kind == "text")
            ),
        }
        for (start, href), (end, next_href) in zip(anchor_tags, anchor_tags[1:])
        if href and not next_href
    ]


def listing_anchors(tables):
    for page in _filter_successful_fetches(tables["index_fetches"], "listing"):
        yield from _add_positions(
            _extract_anchors(page["body"]), fetch_id=page["fetch_id"]
        )


def _extract_source_article_links(page: str, source: dict) -> list[dict]:
    def get_host(url):
        return "".join(urlsplit(url).netloc.split("www."))

    links = []
    for anchor in _extract_anchors(page):
        try:
            url = urljoin(source["homepage_url"], anchor["href"])
        except ValueError:
            continue
        path = urlparse(url).path.lower()
        depth = path.strip("/").count("/") + 1 if path[:6] == "/news/" else 0
        rule_matches = {
            "dated": path[:10] == "/business/" and _ENDS_IN_DATE.search(path),
            "flash": re.search("/(article/|flash-infos/.)", path)
            and not re.search(
                r"/(archive/|newsletter|abonnement)|^/flash-infos/*\Z", path
            ),
            "portal": depth > 1 or ("/articles/" in path and path[-5:] == ".html"),
            "section": depth > 2 and "-" in path.strip("/").rpartition("/")[2],
        }
        if get_host(url) == get_host(source["homepage_url"]) and rule_matches.get(
            source["url_rule"]
        ):
            links.append({"url": url, "title": anchor["anchor_text"]})
    return _deduplicate_by_url(links)


def listing_candidates(tables):
    sources = _index_sources_by_name(tables)
    for page in _filter_successful_fetches(tables["index_fetches"], "listing"):
        if source := sources.get(page["source"]):
            yield from _add_positions(
                _extract_source_article_links(page["body"], source)[:100],
                **_select_fields(page, "fetch_id source"),
            )


def _group_fetches_by_poll(tables: dict) -> list[tuple[dict, datetime, list[dict]]]:
    polls = defaultdict(list)
    sources = _index_sources_by_name(tables)
    for row in tables["index_fetches"]:
        polls[row["polled_at"], row["source"]].append(row)
    return [
        (sources[name], polled_at, polls[polled_at, name])
        for polled_at, name in sorted(polls)
        if name in sources
    ]


def _extract_sitemap_links(source: dict, fetches: list[dict], limit: int) -> list[dict]:
    default_index = (
        f"<loc>{source['homepage_url']}maps/news?type=xml&amp;from=000</loc>"
    )
    index = next(
        (row["body"] for row in _filter_successful_fetches(fetches, "sitemap_index")),
        default_index,
    )
    sitemaps = defaultdict(
        str,
        {
            row["url"]: row["body"]
            for row in reversed(_filter_successful_fetches(fetches, "sitemap"))
        },
    )

    def extract_urls(document):
        return [
            _clean_text(match[1]) for match in re.finditer("<loc>(.*?)</loc>", document)
        ]

    def parse_entries_newest_first(document, start_tag):
        matches = (
            re.match(r"\s*<loc>(?>(.*?)</loc>)\s*<lastmod>(.*?)</lastmod>", fragment)
            for fragment in document.split(start_tag)
        )
        entries = [
            (_clean_text(match[1]), _parse_timestamp(match[2]))
            for match in matches
            if match
        ]
        return sorted(
            entries,
            key=lambda entry: -entry[1].timestamp() if entry[1] else float("inf"),
        )

    links = []
    if source["sitemap_rule"] == "dated":
        urls = [
            url
            for sitemap in extract_urls(index)[: limit // 20 + 8]
            for url in extract_urls(sitemaps[sitemap])
        ]
        links = [
            {"url": url, **_parse_url_metadata(url)}
            for url in urls
            if "/business/" in url and _ENDS_IN_DATE.search(url)
        ]
    if source["sitemap_rule"] == "post":
        post_sitemaps = [
            url
            for url, _ in parse_entries_newest_first(index, "<sitemap>")
            if "post-sitemap" in url
        ][:10]
        links = [
            {
                "url": url,
                **_parse_url_metadata(url),
                "publication_timestamp": _format_timestamp(modified_at),
            }
            for sitemap in post_sitemaps
            for url, modified_at in parse_entries_newest_first(
                sitemaps[sitemap], "<url>"
            )
            if url.startswith(source["homepage_url"])
            and not re.search("/(wp-content|author|tag|category)/", url)
        ]
    return _deduplicate_by_url(links)[:limit]


def _get_sitemap_candidates(tables: dict, rule: str):
    for source, polled_at, fetches in _group_fetches_by_poll(tables):
        if source["sitemap_rule"] == rule:
            yield from _add_positions(
                _extract_sitemap_links(source, fetches, 100),
                source=source["source"],
                polled_at=polled_at,
            )


def dated_sitemap_candidates(tables):
    return _get_sitemap_candidates(tables, "dated")


def post_sitemap_candidates(tables):
    return _get_sitemap_candidates(tables, "post")


def poll_candidates(tables, limit=100):
    for source, polled_at, fetches in _group_fetches_by_poll(tables):
        link_groups = [
            ("feed", _parse_feed_items(row["body"]))
            for row in _filter_successful_fetches(fetches, "feed")
        ]
        link_groups += [
            ("listing", _extract_source_article_links(row["body"], source))
            for row in _filter_successful_fetches(fetches, "listing")
        ]
        links = [
            {"publication_timestamp": None, "found_in": kind} | item
            for kind, items in link_groups
            for item in items[:limit]
        ]
        unique_links = _deduplicate_by_url(links)[:limit]
        sitemap_links = [
            item | {"found_in": "sitemap"}
            for item in _extract_sitemap_links(
                source, fetches, limit - len(unique_links)
            )
        ]
        yield from _add_positions(
            _deduplicate_by_url(unique_links + sitemap_links),
            source=source["source"],
            polled_at=polled_at,
        )


def _collect_events(tables: dict, candidates, mode: str):
    pages_by_url = {
        row["url"]: row
        for row in sorted(tables["page_fetches"], key=lambda row: row["fetch_id"])
        if row["body"] is not None
    }
    sources = _index_sources_by_name(tables)
    for candidate in candidates:
        article = candidate | {
            "subtitle": "",
            "author": "",
            "category": "",
            "content": "",
            "tags": [],
        }
        if page := pages_by_url.get(candidate["url"]):
            article |= _extract_article(page, candidate["title"])
            article["publication_timestamp"] = (
                article["publication_timestamp"] or candidate["publication_timestamp"]
            )
        yield _build_event(
            article,
            sources[candidate["source"]],
            candidate["polled_at"],
            mode,
            fetch_failed=not page,
        )


def collect_batch_events(tables):
    output_columns = """source polled_at url article_id title subtitle author publication_timestamp category content tags
        sentiment topic companies_mentioned is_valid quality_score"""
    return [
        _select_fields(event, output_columns)
        for event in _collect_events(tables, poll_candidates(tables), "batch")
    ]


def failed_fetch_records(tables):
    output_columns = """source polled_at url title publication_timestamp author language reading_time_minutes is_valid
        missing_fields quality_score"""
    events = _collect_events(tables, poll_candidates(tables), "batch")
    return [
        _select_fields(event, output_columns)
        for event in events
        if "fetch_error" in event["missing_fields"]
    ]


def _build_stream_events(tables: dict) -> list[dict]:
    seen_urls = {row["url"] for row in tables["seen_urls"]}
    new_candidates = _deduplicate_by_url(
        [
            candidate
            for candidate in poll_candidates(tables, 50)
            if candidate["url"] not in seen_urls
        ]
    )
    return list(_collect_events(tables, new_candidates, "streaming"))


def collect_stream_events(tables):
    output_columns = """url source polled_at position article_id ingestion_mode title publication_timestamp sentiment topic
        is_valid quality_score"""
    return [
        _select_fields(event, output_columns) for event in _build_stream_events(tables)
    ]


def scheduled_end_to_end_run(tables):
    articles = {
        event["article_id"]: event
        for event in reversed(_build_stream_events(tables))
        if event["title"]
    }.values()
    metrics = {
        column: [row[column] for row in articles]
        for column in "source topic sentiment language source_country".split()
    }
    for metric, column in [
        ("tag", "tags"),
        ("company", "companies_mentioned"),
        ("currency", "currencies_mentioned"),
        ("country_mentioned", "countries_mentioned"),
    ]:
        metrics[metric] = [value for row in articles for value in row[column]]
    for metric, values in metrics.items():
        for negated_count, value in sorted(
            (-values.count(value), value) for value in set(values)
        )[:10]:
            yield {
                "metric_name": metric,
                "value": value,
                "article_count": -negated_count,
                "record_count": len(articles),
            }


def _deduplicate_articles(tables: dict) -> list[dict]:
    newest_first = sorted(
        tables["silver_articles"],
        key=lambda row: (row["silver_object"], row["line_no"]),
        reverse=True,
    )
    return list(
        {row["article_id"]: row for row in newest_first if row["article_id"]}.values()
    )


def story_threads(tables):
    threads = []
    for article in _deduplicate_articles(tables):
        keys = {
            ("url", article["url"]),
            ("title", (article["title"] or "").lower().strip(" ")),
        }
        keys, members = {key for key in keys if key[1]}, [article]
        for other_keys, other_members in [
            thread for thread in threads if thread[0] & keys
        ]:
            keys, members = keys | other_keys, members + other_members
        threads = [thread for thread in threads if not thread[0] & keys] + [
            (keys, members)
        ]
    for _, members in threads:
        ids = [row["article_id"] for row in members]
        sources = {row["source"] for row in members} - {None}
        for article_id in ids:
            yield {
                "article_id": article_id,
                "thread_id": min(ids),
                "thread_size": len(ids),
                "source_count": len(sources),
            }


def company_influence_rank(tables):
    company_sets = [
        {name for name in row["companies_mentioned"] or [] if name and name.strip(" ")}
        for row in _deduplicate_articles(tables)
    ]
    adjacency = {name: [] for names in company_sets for name in names}
    for name, neighbor in (
        pair for names in company_sets for pair in permutations(names, 2)
    ):
        adjacency[name].append(neighbor)
    rank = {name: 1 / len(adjacency) for name in adjacency}
    for _ in range(20):
        dangling_mass = sum(rank[name] for name in adjacency if not adjacency[name])
        rank = {
            name: (0.15 + 0.85 * dangling_mass) / len(adjacency)
            + 0.85
            * sum(rank[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for name, neighbors in adjacency.items()
        }
    return [
        {
            "company": name,
            "partner_count": len(set(adjacency[name])),
            "influence": rank[name],
        }
        for name in adjacency
    ]
