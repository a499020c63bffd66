"""URL filtering by pattern rules found through their rarest literal token.

A rule is ``host/path-prefix``.  It fits its host and every sub-domain of it where the URL's
path starts with the rule's; ``*`` stands for any run of characters.  Each rule is filed
under the one of its literal tokens that is rarest among the URLs to judge.  A URL's own tokens
fetch the rules filed under them, and only those rules run their regular expression, so the
cost of a URL does not grow with the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.frames import other_columns
from tallyward.sources.tables import read_table

TOKEN = re.compile(r"[A-Za-z0-9]+")
OUTPUT = ["host", "path", "rule", "verdict"]


class UrlRule(NamedTuple):
    """``pattern`` is ``host/path-prefix``; ``verdict`` is ``block`` or ``allow``."""

    pattern: str
    verdict: str


SITE_RULES = [UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
              UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow")]
"""The rules applied to crawled pages by :func:`judged_pages`."""


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def rule_regex(pattern: str) -> re.Pattern:
    """Matches ``host + path`` of the URLs that the rule fits."""
    host, slash, path = pattern.partition("/")
    literal = [re.escape(x) for x in (host.lower() + slash + path).split("*")]
    return re.compile(r"(?:[^/]*\.)?" + ".*".join(literal), re.DOTALL)


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every URL fitting the rule has as whole tokens.

    The last token counts only where a separator follows it, because the path is a prefix;
    tokens that touch a ``*`` may be parts of longer ones.
    """
    host, slash, path = pattern.partition("/")
    text = host.lower() + slash + path
    return [m[0] for m in TOKEN.finditer(text)
            if m.end() < len(text) and text[m.end()] != "*" and text[m.start() - 1:m.start()] != "*"]


def token_counts(urls: DataFrame, url: str, tokens: Iterable[str]) -> dict[str, int]:
    """In how many URLs each of ``tokens`` occurs; one pass, one small row set per task."""
    wanted = frozenset(tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(wanted.intersection(TOKEN.findall("".join(split_url(value)))))
        yield pa.RecordBatch.from_pydict({"token": pa.array(seen.keys(), pa.string()),
                                          "n": pa.array(seen.values(), pa.int64())})

    rows = (urls.select(url).mapInArrow(count, "token string, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).collect())
    return {r["token"]: r["n"] for r in rows}


def index_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str | None, list[UrlRule]]:
    """Rules by their rarest literal token; those without one are filed under None."""
    index: dict[str | None, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        tokens = literal_tokens(rule.pattern)
        index[min(tokens, key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)
    return dict(index)


def judge_urls(df: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host, path, rule, verdict`` for every row.

    The longest fitting rule decides; among equally long ones ``block`` wins, then the smaller
    pattern.  Where no rule fits, ``rule`` is null and ``verdict`` is ``default``.  Null URLs
    and texts without ``://`` have an empty host and path, which no rule fits.  Columns of
    ``df`` named like an output are replaced; repeated rows are judged alike.  ``rules`` is a
    list held by every task.
    """
    index = index_rules(rules, token_counts(df, url, {t for r in rules for t in literal_tokens(r.pattern)}))
    order = lambda r: (-len(r.pattern), r.verdict != "block", r.pattern)
    kept = other_columns(df, OUTPUT)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = {token: [(r, rule_regex(r.pattern)) for r in found] for token, found in index.items()}
        for batch in batches:
            rows = []
            for value in batch.column(len(kept)).to_pylist():
                host, path = split_url(value)
                found = [r for token in {None, *TOKEN.findall(host + path)} for r, regex in filed.get(token, ())
                         if regex.match(host + path)]
                best = min(found, key=order, default=UrlRule(None, default))
                rows.append((host, path, *best))
            columns = zip(*rows) if rows else [()] * len(OUTPUT)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, pa.string()) for c in columns)], names=[*kept, *OUTPUT])

    schema = df.select(*kept, *(F.lit("").alias(c) for c in OUTPUT)).schema
    for field in schema:
        field.nullable = True
    return df.select(*kept, F.col(url).alias("_judged_url")).mapInArrow(judge, schema)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of :data:`SITE_RULES` on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES) \
        .select("page_id", *OUTPUT)


JUDGED_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN
           regexp_extract(substr(url, strpos(url, '://') + 3), '^[^?#]*') ELSE '' END AS rest
  FROM pages),
named AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(rest, ''), '/(?s:.*)$') AS path
  FROM parts),
rules(rule, rule_host, rule_path, verdict) AS (VALUES
  ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
  ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow'))
SELECT page_id, coalesce(host, '') AS host, path, arg_max(r.rule, length(r.rule)) AS rule,
       coalesce(arg_max(r.verdict, length(r.rule)), 'allow') AS verdict
FROM named LEFT JOIN rules r
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""
