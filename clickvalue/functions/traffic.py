"""Business rules for classifying session traffic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickvalue.functions.expressions import ColumnOrName, case_when

# Placeholder strings that the export uses for missing values.
PLACEHOLDERS = (
    "unknown.unknown",
    "(not set)",
    "not available in demo dataset",
    "(not provided)",
    "(none)",
    "<NA>",
    "",
)

# Traffic source groups and the substrings that identify them; the first match wins.
SOURCE_GROUPS = {
    "google": ("google",),
    "youtube": ("youtube", "yt.be"),
    "yahoo": ("yahoo",),
    "facebook": ("facebook", "fb.com"),
    "bing": ("bing",),
    "reddit": ("reddit",),
    "pinterest": ("pinterest",),
    "baidu": ("baidu",),
}

# Network types and the domain substrings that identify them; the first match wins.
NETWORK_TYPES = {
    "Corporate": (
        "business",
        "corp",
        "office",
        "tech",
        "static",
        "fixed",
        "consulting",
        "edu",
        "gov",
        "global",
        "firm",
        "studio",
        "agency",
    ),
    "Home_ISP": (
        "comcast",
        "verizon",
        "att.net",
        "rr.com",
        "cox.net",
        "btcentral",
        "virgin",
        "bell",
        "rogers",
        "shaw",
        "telecom",
        "mobile",
        "dsl",
        "cable",
        "broadband",
        "fallback",
    ),
}
UNKNOWN_DOMAINS = ("(not set)", "unknown.unknown", "nan", "unknown")


class JunkRule(NamedTuple):
    """A SQL predicate that flags junk sessions, and the columns it requires."""

    junk_class: str
    condition: str
    columns: tuple[str, ...]


JUNK_RULES = (
    JunkRule("internal", "contains(network_domain, 'google')", ("network_domain",)),
    JunkRule("internal", "city = 'Mountain View'", ("city",)),
    JunkRule("bot", "hits > 500 AND time_on_site = 0", ("hits", "time_on_site")),
    JunkRule("bot", "pageviews > 500 AND bounces = 1", ("pageviews", "bounces")),
    JunkRule(
        "bot",
        "contains(browser, 'CT_JOB_ID') OR contains(browser, 'ecgiwap')",
        ("browser",),
    ),
    JunkRule("tracking_error", "revenue > 0 AND bounces = 1", ("revenue", "bounces")),
    JunkRule(
        "fake_whale",
        "revenue > 0 AND pageviews <= 1 AND time_on_site = 0",
        ("revenue", "pageviews", "time_on_site"),
    ),
)


def is_junk(rules: Iterable[JunkRule], available_cols: Iterable[str]) -> Column:
    """Check whether a session matches any rule whose columns are available; null is no match."""
    columns = set(available_cols)
    conditions = [
        f"({rule.condition})" for rule in rules if columns.issuperset(rule.columns)
    ]
    return F.expr(f"coalesce({' OR '.join(conditions) or 'false'}, false)")


def source_group(
    source: ColumnOrName, groups: Mapping[str, Sequence[str]] = SOURCE_GROUPS
) -> Column:
    """Map a traffic source to its group, falling back to the lowercased source."""
    source_lower = F.lower(source)
    rules = _substring_rules(source_lower, groups)
    return case_when([*rules, (source_lower == "(direct)", "direct")], source_lower)


def network_type(
    domain: ColumnOrName, types: Mapping[str, Sequence[str]] = NETWORK_TYPES
) -> Column:
    """Classify a domain by network type, ignoring the domain's case."""
    domain_lower = F.lower(domain)
    is_unknown = domain_lower.isNull() | domain_lower.isin(*UNKNOWN_DOMAINS)
    rules = _substring_rules(domain_lower, types)
    return case_when([*rules, (is_unknown, "Unknown")], "Other_International")


def _substring_rules(
    column: Column, substrings_by_label: Mapping[str, Sequence[str]]
) -> list[tuple[Column, str]]:
    return [
        (column.rlike("|".join(map(re.escape, substrings))), label)
        for label, substrings in substrings_by_label.items()
    ]
