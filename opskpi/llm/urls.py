"""Allowing or blocking pages by rules on their URL.

A rule is text to look for in a URL's host and path. ``||`` at its start ties it to the start
of the host or of one of its labels, so ``||example.com/de/`` holds for all subdomains; ``*``
stands for any characters. Each rule is kept under its rarest word, which every URL that it fits
must hold as a whole word. A URL's words fetch the rules to try, and only those run as patterns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INDEX_TYPE = "array<array<struct<word:string,text:string,verdict:string,regex:string,sites:boolean>>>"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs that hold ``text``; the longest rule that fits decides.

    Rules for ``sites`` go before all others.
    """

    text: str
    verdict: str
    sites: bool = False

    @property
    def regex(self) -> str:
        """The rule as a regular expression that Java and Python read alike."""
        body = self.text.removeprefix("||")
        quoted = "[\\s\\S]*".join(re.sub(r"([^\w\s])", r"\\\1", part, flags=re.ASCII) for part in body.split("*"))
        return ("^(?:[^/]*\\.)?" if body != self.text else "") + quoted

    @property
    def words(self) -> set[str]:
        """Words that stand whole in every URL that the rule fits: those with a sign, or a label's start, at both ends."""
        marked = self.text.replace("||", ".", 1) if self.text.startswith("||") else self.text
        return {m[1].translate(str.maketrans(_UPPER, _LOWER)) for m in re.finditer(r"(?<=[^A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])", marked)}


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains, and the paths that start like the one given: ``example.com/de/``."""
    return UrlRule("||" + site, verdict, sites=True)


#: Hosts and folders that serve advertising, tracking or account pages instead of text.
UNWANTED_PAGES = tuple(
    UrlRule(text, "block")
    for text in (
        "||ad.", "||ads.", "||adserver.", "||ads-", "-ads.", "||track.", "||tracking.", "-track.", "-tracker.", "||telemetry.",
        "/ads/", "/adserver/", "/banner/", "/banners/", "/track/", "/tracking/", "/pixel/", "/login/", "/signin/", "/signup/", "/cart/", "/checkout/",
        "/wp-admin/", "/cgi-bin/",
    )
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case, and the path after it.

    Both are empty for a null URL and one without ``://``.
    """
    parts = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def url_words(address: Column) -> Column:
    """The distinct runs of ASCII letters and digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(address, _UPPER, _LOWER), F.lit("[a-z0-9]+"), F.lit(0)))


def _word_counts(pages: DataFrame, address: Column, words: Iterable[str]) -> dict[str, int]:
    """How many rows hold each of the rules' words; no more rows than words come to the driver."""
    asked = pages.sparkSession.createDataFrame([(w,) for w in words], "word string")
    found = pages.select(F.explode(url_words(address)).alias("word")).join(F.broadcast(asked), "word")
    return {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _index(rules: Sequence[UrlRule], counts: dict[str, int]) -> list[list[dict]]:
    """Rules in as many slots as there are rules, by the hash of their rarest word; the last slot has those without one."""
    slots: list[list[dict]] = [[] for _ in range(len(rules) + 1)]
    for rule in rules:
        word = min(rule.words, key=lambda w: (counts.get(w, 0), w), default=None)
        entry = {"word": word, "text": rule.text.removeprefix("||") if rule.sites else rule.text, "verdict": rule.verdict, "regex": rule.regex, "sites": rule.sites}
        slots[-1 if word is None else _slot(word, len(rules))].append(entry)
    return slots


def _slot(word: str, n: int) -> int:
    from zlib import crc32

    return crc32(word.encode()) % n


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", into: str = "judged", otherwise: str = "allow") -> DataFrame:
    """``pages`` with a column ``into``: host, path, verdict, and the ``rule`` that gave it.

    Of the rules that fit, those for sites go first, then the longest, then the first by text;
    ``rule`` is null and the verdict ``otherwise`` if none fits. Null URLs, and those without
    ``://``, have an empty host and path. Every row is judged by itself, so repeated rows stay,
    and other columns are left alone; an earlier column named ``into`` is replaced. The rules
    are part of the plan, so there may be some ten thousands of them.
    """
    # Each step reads the column that the one before it made, so that no part is worked out twice.
    host, path = host_and_path(pages[url_col].cast("string"))
    split = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path")))
    host, path = (F.col(into)[name] for name in ("host", "path"))
    if not rules:
        none = F.lit(None).cast("string")
        return split.withColumn(into, F.struct(host, path, none.alias("rule"), F.lit(otherwise).alias("verdict")))
    joined = split.withColumn(into, F.struct(host, path, F.concat(host, path).alias("address")))
    address = F.col(into)["address"]
    counts = _word_counts(joined, address, {w for r in rules for w in r.words})
    index = F.from_json(F.lit(json.dumps(_index(rules, counts))), _INDEX_TYPE)
    fetched = F.flatten(
        F.transform(
            url_words(address),
            lambda word: F.filter(F.get(index, F.crc32(word.cast("binary")) % len(rules)), lambda rule: rule["word"] == word),
        )
    )
    tried = F.concat(fetched, F.get(index, F.lit(len(rules))))
    fitting = F.filter(tried, lambda rule: F.regexp_like(address, rule["regex"]))
    # Arrays of structs compare field by field, so the smallest one is the rule that decides.
    order = F.transform(fitting, lambda r: F.struct((~r["sites"]).alias("later"), (-F.length(r["text"])).alias("size"), r["text"].alias("rule"), r["verdict"].alias("verdict")))
    found = joined.withColumn(into, F.struct(host, path, F.array_min(order).alias("best")))
    best = F.col(into)["best"]
    return found.withColumn(into, F.struct(host, path, best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict")))
