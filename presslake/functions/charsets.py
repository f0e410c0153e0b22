"""Decode fetched pages whose declared charset may be wrong, unknown or missing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, is_valid_utf8, lit, struct, when

from presslake.functions.batches import map_values
from presslake.schemas import BOOLEAN, STRING, record

DECODED_PAGE = record(charset=STRING, used_fallback=BOOLEAN, page_text=STRING)

# A page's charset declaration is expected within its first 4096 bytes.
_CHARSET_PATTERN = re.compile(rb"""charset=["']?([\w.-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 4096
_LEGACY_CHARSETS = ("windows-1252", "iso-8859-1")
# Sequences that appear when UTF-8 is incorrectly decoded with a single-byte encoding.
_MOJIBAKE_MARKERS = ("Ã", "â€")


def _try_decode(body: bytes, charset: str, errors: str = "strict") -> str | None:
    try:
        text = str(body, charset, errors)
        # Escape codecs can produce lone surrogates, which Spark strings cannot represent.
        return text if charset == "utf-8" else text.encode(errors=errors).decode()
    except (LookupError, ValueError):
        return None


def decode_body(body: bytes, header_charset: str | None) -> tuple[str, bool, str]:
    """Decode one page body into a ``DECODED_PAGE`` tuple."""
    http_charset = (header_charset or "").lower()
    charset_match = _CHARSET_PATTERN.search(body, 0, _CHARSET_SNIFF_BYTES)
    for charset in filter(
        None,
        (
            "utf-8",
            charset_match and charset_match[1].decode().lower(),
            http_charset,
            *_LEGACY_CHARSETS,
        ),
    ):
        text = _try_decode(body, charset)
        if text is not None and not any(marker in text for marker in _MOJIBAKE_MARKERS):
            return charset, False, text
    fallback_text = _try_decode(body, http_charset, "replace")
    return (
        ("utf-8", True, body.decode(errors="replace"))
        if fallback_text is None
        else (http_charset, True, fallback_text)
    )


def decode_page(body: Column, header_charset: Column) -> Column:
    """Decode a page into a ``DECODED_PAGE`` struct using the first charset that yields no errors or mojibake.

    UTF-8 is tried first, then the page's declared charset, the response header's and two legacy encodings.
    If all fail, the header charset is used with replacement characters. Clean UTF-8 is decoded in the JVM.
    """
    text = body.cast("string")
    is_clean_utf8 = is_valid_utf8(text)
    for marker in _MOJIBAKE_MARKERS:
        is_clean_utf8 &= ~text.contains(marker)
    utf8_result = struct(lit("utf-8"), lit(False), text).cast(DECODED_PAGE)
    udf_result = map_values(
        decode_body, DECODED_PAGE, when(~is_clean_utf8, body), header_charset
    )
    return coalesce(udf_result, when(body.isNotNull(), utf8_result))
