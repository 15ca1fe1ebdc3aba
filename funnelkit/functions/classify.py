"""Host, region, page-type and country classification expressions.

All tests are case-sensitive substring or ``LIKE`` tests on the text as
stored, evaluated JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading host labels stripped (at most one, first match wins) to get the site host.
STRIP_PREFIXES = ("checkout.", "shop.", "www.")

# Substrings that mark a non-production host (deploy previews, sandboxes,
# test and staging sites, translation proxies, capture and mall mirrors, CDN edges).
DENY_TOKENS = ("deploy", "sandbox", "production", "staging", "development", "test", "local",
               "translate", "capture", "mall", "edgemesh")

# Landing page types, first match wins: (substring of the URL, label).
PAGE_RULES = (
    ("collections", "collection"),
    ("gift", "gift guide"),
    ("account", "account"),
    ("pages", "page"),
    ("blogs", "blog"),
    ("products", "product"),
    ("cart", "cart"),
    ("checkout", "checkout"),
)
# Purchase confirmation pages; the underscore is a LIKE wildcard.
PURCHASE_PAGE_LIKE = "%thank_you%"


@dataclass(frozen=True)
class SiteProfile:
    """The shop's identity: brand token in its host names and its home host and URL."""

    brand: str
    home_domain: str
    home_url: str
    home_country: str = "United States"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def normalize_hostname(host, prefixes=STRIP_PREFIXES) -> Column:
    """Strip at most one leading prefix (first listed match wins)."""
    h = _c(host)
    expr = None
    for p in prefixes:
        branch = F.substring(h, len(p) + 1, 1 << 30)
        expr = F.when(h.startswith(p), branch) if expr is None else expr.when(h.startswith(p), branch)
    return expr.otherwise(h) if expr is not None else h


def production_domain_flag(host, brand: str, deny=DENY_TOKENS) -> Column:
    """``'1'`` when the raw host contains the brand and no deny token, else ``'0'`` (NULL too)."""
    h = _c(host)
    cond = h.contains(brand)
    for token in deny:
        cond = cond & ~h.contains(token)
    return F.when(cond, F.lit("1")).otherwise(F.lit("0"))


def site_region(flag, extracted_host, home_domain: str) -> Column:
    """``US`` for non-production hosts or the home host itself, else ``Intl``."""
    f, e = _c(flag), _c(extracted_host)
    return F.when((f == "0") | (e == F.lit(home_domain)), F.lit("US")).otherwise(F.lit("Intl"))


def page_type(flag, url, home_url: str, rules=PAGE_RULES) -> Column:
    """First matching rule on the whole landing URL, else ``other`` (NULL URL too)."""
    f, u = _c(flag), _c(url)
    expr = F.when(f == "0", F.lit("non production")).when(u == F.lit(home_url), F.lit("home"))
    for token, label in rules:
        expr = expr.when(u.contains(token), F.lit(label))
    expr = expr.when(u.like(PURCHASE_PAGE_LIKE), F.lit("purchase"))
    expr = expr.when(~u.startswith(home_url), F.lit("intl"))
    return expr.otherwise(F.lit("other"))


def domestic_flag(country, home_country: str) -> Column:
    """``Outside <home>`` when the country differs from home, else ``<home>`` (NULL too)."""
    c = _c(country)
    return F.when(c != F.lit(home_country), F.lit(f"Outside {home_country}")).otherwise(F.lit(home_country))
