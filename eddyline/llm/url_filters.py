"""Judge addresses by pattern rules without trying every rule on every address.

Each rule names literal words that an address must hold for its pattern to fit. The rule is filed
under the one that is rarest in the addresses at hand; an address's own words then fetch the few
rules worth running as regular expressions. Rules and index travel inside the query plan, which
suits lists of up to some ten thousand rules.
"""

from __future__ import annotations

import json
import re
import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.columns import ascii_lower


class Rule(NamedTuple):
    """``pattern`` is matched against the lowered host followed by the rest of the address.
    ``words`` are lower-case runs of letters and digits that every fitting address holds whole.
    Rules of a higher ``rank`` win, then longer names."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and for the paths that start as the site's does."""
    host, _, path = site.partition("/")
    pattern = r"^(?:[^/?#]*\.)?" + re.escape(host) + re.escape("/" + path)
    whole = site if site.endswith("/") else site[: len(site) - len(re.split(r"[^A-Za-z0-9]", site)[-1])]
    return Rule(site, verdict, pattern, tuple(re.findall(r"[a-z0-9]+", whole.lower())), rank=1)


# Pages that hold no prose worth training on, by a word in their path or host.
PATH_WORDS = ("login", "signin", "signup", "logout", "register", "cart", "checkout", "search", "captcha")
FILE_ENDINGS = ("exe", "zip", "gz", "rar", "iso", "apk", "dmg", "jpg", "png", "gif", "mp3", "mp4", "css", "js")
HOST_WORDS = ("casino", "poker", "porn", "xxx", "escort", "torrent")

CONTENT_RULES = (
    *(Rule(f"page:{w}", "block", rf"(?i)/{w}(?:[/?#.]|$)", (w,)) for w in PATH_WORDS),
    *(Rule(f"file:{w}", "block", rf"(?i)/[^?#]*\.{w}(?:[?#]|$)", (w,)) for w in FILE_ENDINGS),
    *(Rule(f"host:{w}", "block", rf"^(?:[^/?#]*[.-])?{w}[.-]", (w,)) for w in HOST_WORDS),
)


def address_words(subject: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(subject), F.lit("[a-z0-9]+"), F.lit(0)))


def rarest_words(urls: DataFrame, rules: list[Rule]) -> list[str]:
    """For each rule the one of its words that the fewest addresses hold."""
    needed = sorted({w for rule in rules for w in rule.words})
    words = urls.sparkSession.createDataFrame([(w,) for w in needed], "word string")
    held = urls.select(F.explode(address_words(F.col("subject"))).alias("word"))
    counted = {r["word"]: r["count"] for r in held.join(F.broadcast(words), "word").groupBy("word").count().collect()}
    return [min(rule.words, key=lambda w: (counted.get(w, 0), w)) for rule in rules]


def literal(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def judge_urls(
    pages: DataFrame, rules: list[Rule], default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row for each page: its id, ``host``, ``path``, and the ``rule`` and ``verdict`` that hold.

    The host is what follows the first ``://`` (A-Z lowered), up to ``/``, ``?`` or ``#``; the path
    goes on to ``?`` or ``#``. Null urls and those without ``://`` have neither and get the default
    verdict, as do addresses that no rule fits (their ``rule`` is null). Among fitting rules rank,
    then name length, then name decide. Rows are independent: repeated rows each get a result, other
    columns are ignored, and an empty table gives an empty one. Every rule must name a word.
    """
    rules = list(rules)
    if missing := [rule.name for rule in rules if not rule.words]:
        raise ValueError(f"rules without a literal word: {missing}")
    part = lambda group: F.coalesce(
        F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$", group), F.lit("")
    )
    urls = pages.select(F.col(id_column), ascii_lower(part(1)).alias("host"), part(2).alias("path"), part(3).alias("rest"))
    urls = urls.withColumn("subject", F.concat("host", "path", "rest"))
    if not rules:
        return urls.select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    size = 2 * len(rules) + 1
    index: list[list] = [[] for _ in range(size)]
    for number, word in enumerate(rarest_words(urls, rules)):
        index[zlib.crc32(word.encode()) % size].append({"word": word, "number": number})
    shelf = literal(index, "array<array<struct<word string, number int>>>")
    patterns = literal([r.pattern for r in rules], "array<string>")
    order = sorted(range(len(rules)), key=lambda i: (rules[i].rank, len(rules[i].name), rules[i].name))
    place = {number: i for i, number in enumerate(order)}
    places = literal([place[i] for i in range(len(rules))], "array<int>")

    fetched = F.flatten(
        F.transform(
            address_words(F.col("subject")),
            lambda w: F.filter(F.get(shelf, F.pmod(F.crc32(w), F.lit(size)).cast("int")), lambda e: e["word"] == w),
        )
    )
    fitting = F.filter("candidates", lambda e: F.regexp_like("subject", F.get(patterns, e["number"])))
    best = F.array_max(F.transform(fitting, lambda e: F.get(places, e["number"])))
    names = literal([rules[i].name for i in order], "array<string>")
    verdicts = literal([rules[i].verdict for i in order], "array<string>")
    return (
        urls.withColumn("candidates", fetched)
        .withColumn("best", best)
        .select(
            id_column,
            "host",
            "path",
            F.get(names, F.col("best")).alias("rule"),
            F.coalesce(F.get(verdicts, F.col("best")), F.lit(default)).alias("verdict"),
        )
    )
