"""Word lists for sentiment scoring, topic classification, tagging and entity extraction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Words that indicate positive or negative market sentiment.
POSITIVE_WORDS = """beat boost bullish gain gains growth higher improve improves positive profit rally
    record rise rises strong surge""".split()
NEGATIVE_WORDS = """bearish crisis cut decline declines drop drops fall falls fear inflation loss lower
    negative recession risk slump tensions weak""".split()

# English and French stopwords, excluded from tags and keywords.
STOPWORDS = (
    """the and for with from that this into over under about after before than its
    sur les des une dans pour avec plus aux par est""".split()
)

# Countries and currencies, spelled as they are reported.
COUNTRIES = (
    "Morocco, Maroc, USA, United States, US, UK, Britain, France, Germany, China, Japan, Russia, "
    "Saudi Arabia, Spain, Italy, India, Canada, Brazil, UAE, Qatar"
).split(", ")
CURRENCIES = "USD EUR GBP JPY MAD CNY DOLLAR DOLLARS EURO EUROS DIRHAM DIRHAMS".split()

# Words that mark the end of a company name.
COMPANY_SUFFIXES = (
    """Inc Corp Corporation Group Holdings Bank Energy Airlines Motors Technologies
    TotalEnergies Shell Apple Microsoft Amazon Tesla Nvidia Meta Google""".split()
)

# Keywords by topic. Ties resolve to the topic listed first.
TOPIC_KEYWORDS = {
    "Oil Market": ("oil", "petrol", "pétrole", "energy", "brent", "crude"),
    "Stock Market": (
        "stocks",
        "shares",
        "equities",
        "bourse",
        "market",
        "nasdaq",
        "dow",
    ),
    "Currencies": ("dollar", "euro", "currency", "forex", "dirham", "yen"),
    "Inflation": ("inflation", "prices", "cpi", "rate", "rates"),
    "Banking": ("bank", "fed", "central bank", "loan", "credit"),
    "Technology": ("ai", "chip", "software", "technology", "cloud"),
    "Economy": ("economy", "economic", "growth", "gdp", "pib"),
}


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary for a news domain. Override any list to support another market or language."""

    positive: Sequence[str] = tuple(POSITIVE_WORDS)
    negative: Sequence[str] = tuple(NEGATIVE_WORDS)
    stopwords: Sequence[str] = tuple(STOPWORDS)
    countries: Sequence[str] = tuple(COUNTRIES)
    currencies: Sequence[str] = tuple(CURRENCIES)
    company_suffixes: Sequence[str] = tuple(COMPANY_SUFFIXES)
    topics: Mapping[str, Sequence[str]] = field(default_factory=TOPIC_KEYWORDS.copy)
    fallback_topic: str = "Business"


FINANCE = Lexicon()
