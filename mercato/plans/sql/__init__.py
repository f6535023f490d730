"""Reference SQL (DuckDB dialect) stating what each query returns, as an independent check.

``star.sql`` rebuilds silver and the star from the raw tables in plain SQL; each
``<query>.sql`` beside it holds the final statement (optionally preceded by more
CTEs).  :func:`reference_sql` joins the two and fills in the city rule chains from
the same rule tables the Spark jobs use, so the two implementations share only
data, not logic.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from mercato.functions.city_rules import (
    CUSTOMER_CITY_RULES,
    GEOLOCATION_CITY_RULES,
    SELLER_CITY_RULES,
)

HERE = Path(__file__).parent


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _rule_case(subject: str, rules, otherwise: str, extra: str = "") -> str:
    parts = ["CASE"]
    for kind, patterns, result in rules:
        if kind == "in":
            cond = f"{subject} IN ({', '.join(_quote(p) for p in patterns)})"
        else:
            cond = " OR ".join(f"{subject} ILIKE {_quote(p)}" for p in patterns)
        parts.append(f"WHEN {cond} THEN {'NULL' if result is None else _quote(result)}")
    if extra:
        parts.append(extra)
    parts.append(f"ELSE {otherwise} END")
    return "\n".join(parts)


def _sentence(col: str) -> str:
    return f"upper(substr({col}, 1, 1)) || lower(substr({col}, 2))"


def _fills() -> dict[str, str]:
    geo = _rule_case("lower(trim(c.city, ' '))", GEOLOCATION_CITY_RULES, "c.city")
    seller = _rule_case("lower(trim(seller_city, ' '))", SELLER_CITY_RULES, _sentence("seller_city"))
    s = "lower(trim(customer_city, ' '))"
    cuts = "\n".join(
        [
            f"WHEN strpos({s}, '(') > 0 THEN split_part(customer_city, '(', 1)",
            f"WHEN strpos({s}, ' d''') > 0 OR strpos({s}, ' d ') > 0 OR strpos({s}, '- ') > 0 "
            "THEN trim(regexp_replace(customer_city, '(?is) d.*$', ''), ' ')",
            f"WHEN strpos({s}, '-') > 0 THEN trim(split_part(customer_city, '-', 1), ' ')",
            f"WHEN strpos({s}, 'quilometro') > 0 THEN 'Porto Seguro'",
            f"WHEN strpos({s}, 'vendas@') > 0 THEN NULL",
        ]
    )
    customer = _rule_case(s, CUSTOMER_CITY_RULES, _sentence("customer_city"), extra=cuts)
    return {"geolocation_city_rules": geo, "seller_city_rules": seller, "customer_city_rules": customer}


@lru_cache(maxsize=None)
def star_ctes() -> str:
    text = (HERE / "star.sql").read_text()
    for key, value in _fills().items():
        text = text.replace("{" + key + "}", value)
    return text


def _first_keyword(sql: str) -> str:
    for line in sql.splitlines():
        stripped = line.strip()
        if stripped and not stripped.startswith("--"):
            return stripped.split()[0].upper()
    return ""


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name`` over the raw tables."""
    body = (HERE / f"{name}.sql").read_text()
    joiner = "\n" if _first_keyword(body) == "SELECT" else ",\n"
    return "WITH " + star_ctes() + joiner + body


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "star")
