"""URLs and object names built from tickers.

The ticker is pasted into fixed templates.  Page URLs turn every blank into
``%20`` and encode nothing else; API URLs and object keys encode nothing at all,
so the ticker can always be recovered from the object key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share-count page template: prefix + ticker + suffix, then blanks become %20.
PAGE_URL_PREFIX = "https://data.example.net/term/shares/"
PAGE_URL_SUFFIX = "/shares-outstanding/"

# Vendor API template: prefix + ticker, no encoding.  The credential is added by the transport.
API_URL_PREFIX = "https://api.example.net/v1/statements/"

# Stored statement documents are named prefix + ticker + suffix.
OBJECT_KEY_PREFIX = "statements/"
OBJECT_KEY_SUFFIX = ".json"


def page_url(ticker: Column, prefix: str = PAGE_URL_PREFIX, suffix: str = PAGE_URL_SUFFIX) -> Column:
    return F.replace(F.concat(F.lit(prefix), ticker, F.lit(suffix)), F.lit(" "), F.lit("%20"))


def api_url(ticker: Column, prefix: str = API_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), ticker)


def object_key(ticker: Column, prefix: str = OBJECT_KEY_PREFIX, suffix: str = OBJECT_KEY_SUFFIX) -> Column:
    return F.concat(F.lit(prefix), ticker, F.lit(suffix))


def is_document_key(key: Column, prefix: str = OBJECT_KEY_PREFIX, suffix: str = OBJECT_KEY_SUFFIX) -> Column:
    return key.startswith(prefix) & key.endswith(suffix) & (F.length(key) >= len(prefix) + len(suffix))


def ticker_from_key(key: Column, prefix: str = OBJECT_KEY_PREFIX, suffix: str = OBJECT_KEY_SUFFIX) -> Column:
    """The text between prefix and suffix, exactly; NULL when the key has another shape."""
    inner_len = F.length(key) - len(prefix) - len(suffix)
    return F.when(is_document_key(key, prefix, suffix), key.substr(F.lit(len(prefix) + 1), inner_len))
