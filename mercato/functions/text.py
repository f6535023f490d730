"""Text normalization expressions: rule chains, sentence case, blank handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.city_rules import (
    CUSTOMER_CITY_RULES,
    GEOLOCATION_CITY_RULES,
    SELLER_CITY_RULES,
)


def squash(c: Column) -> Column:
    """The form rules are matched on: spaces trimmed at both ends, lower case."""
    return F.lower(F.trim(c))


def rule_matches(text: Column, kind: str, patterns: Sequence[str]) -> Column:
    if kind == "in":
        return text.isin(list(patterns))
    if kind == "like":
        cond = None
        for p in patterns:
            m = text.ilike(p)
            cond = m if cond is None else (cond | m)
        return cond
    raise ValueError(f"unknown rule kind {kind!r}")


def apply_rules(text: Column, rules, otherwise: Column) -> Column:
    """First-match rule chain over ``text``; ``otherwise`` when no rule matches.

    A non-matching comparison on a NULL input is unknown, so NULL text falls
    through to ``otherwise`` exactly as a SQL CASE would.
    """
    chain = None
    for kind, patterns, result in rules:
        cond = rule_matches(text, kind, patterns)
        value = F.lit(result).cast("string")
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return otherwise if chain is None else chain.otherwise(otherwise)


def sentence_case(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased (no trimming)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def blank_to_null(c: Column) -> Column:
    """Spaces trimmed at both ends; empty text becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """Non-NULL text that is empty or only spaces."""
    return F.trim(c) == F.lit("")


def repair_geolocation_city(city: Column) -> Column:
    """Repair a voted zip-code city: first matching rule, then every 'sao' becomes 'São'."""
    repaired = apply_rules(squash(city), GEOLOCATION_CITY_RULES, city)
    return F.regexp_replace(repaired, "(?i)sao", "São")


def normalize_seller_city(city: Column) -> Column:
    """Seller city: first matching rule, otherwise the untrimmed city in sentence case."""
    return apply_rules(squash(city), SELLER_CITY_RULES, sentence_case(city))


def normalize_customer_city(city: Column) -> Column:
    """Customer city: fixed names first, then cut-off rules, then sentence case.

    After the fixed names: text holding '(' keeps the raw text before it; text
    holding " d'", " d " or "- " keeps the raw text before the first " d" (any case),
    trimmed; text holding '-' keeps the raw text before the first '-', trimmed;
    'quilometro' means Porto Seguro; an e-mail address gives NULL.
    """
    s = squash(city)
    fixed = None
    for kind, patterns, result in CUSTOMER_CITY_RULES:
        cond = rule_matches(s, kind, patterns)
        value = F.lit(result).cast("string")
        fixed = F.when(cond, value) if fixed is None else fixed.when(cond, value)
    return (
        fixed.when(s.contains("("), F.substring_index(city, "(", 1))
        .when(
            s.contains(" d'") | s.contains(" d ") | s.contains("- "),
            F.trim(F.regexp_replace(city, "(?is) d.*$", "")),
        )
        .when(s.contains("-"), F.trim(F.substring_index(city, "-", 1)))
        .when(s.contains("quilometro"), F.lit("Porto Seguro"))
        .when(s.contains("vendas@"), F.lit(None).cast("string"))
        .otherwise(sentence_case(city))
    )


def clean_state(state: Column) -> Column:
    """State code: trimmed and upper-cased."""
    return F.upper(F.trim(state))
