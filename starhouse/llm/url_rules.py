"""Allow and block lists for URLs, looked up through a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starhouse.llm.bloom import possible_hits
from starhouse.session import stage

# Rules as host and path: a rule holds for its host and all subdomains where the path starts alike.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Words of host names whose sites are blocked where no rule holds.
BLOCKED_WORDS = """
    ad ads adserver adult bet bets betting casino casinos escort escorts gambling jackpot malware phishing pharmacy
    pill pills poker porn porno sex slots spam torrent torrents viagra warez xxx
""".split()
MAX_BLOCKS = 1 << 18  # 64-bit blocks of the filter: 4 MB with their numbers, however long the list


def url_host(url: str = "url") -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_sites(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` of every site among ``pages`` with a blocked word in its name.

    A site is the part of a host from the last label that holds such a word, alone or
    between hyphens, so its subdomains belong to it.  The path is empty: all of the site is listed.
    """
    label = rf"^(?:.*\.)?((?:[^.]*-)?(?:{'|'.join(BLOCKED_WORDS)})(?:-[^.]*)?(?:\.[^.]*)*)$"
    return pages.select(F.regexp_extract(url_host(), label, 1).alias("host")).where("host != ''").distinct().select(
        "host", F.lit("").alias("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; ``listed`` has ``host`` and ``path``
    of blocked URLs and sites, which decide where no rule fits.  Entries are canonical: a lower-case
    host without scheme, a path without query.  Only the host endings and path
    beginnings that are as long as some entry's are looked up; what passes the
    filter is joined with the entries, so false positives drop out.  NULL URLs and
    those without ``://`` have an empty host and path and are allowed.
    """
    entries = stage(rules.select("host", "path", "verdict", F.lit(True).alias("is_rule"))
                    .union(listed.select("host", "path", F.lit("block"), F.lit(False))), "url-entries")
    key = F.xxhash64("entry_host", "entry_path")
    shapes = entries.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
    lookups = [F.struct(F.substring_index("host", ".", -labels).alias("entry_host"),
                        F.substring("path", 1, chars).alias("entry_path")) for labels, chars in shapes.collect()]
    entries = entries.withColumnsRenamed({"host": "entry_host", "path": "entry_path"})
    urls = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    none = F.array().cast("array<struct<entry_host:string,entry_path:string>>")
    possible = possible_hits(urls.select("host", "path").distinct()
                             .select("host", "path", F.inline(F.array(*lookups) if lookups else none)),
                             key, entries, key, MAX_BLOCKS)
    rank = F.struct("is_rule", F.length("entry_host") + F.length("entry_path"), F.length("entry_host"))
    decided = stage(possible.join(entries, ["entry_host", "entry_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.when(F.col("is_rule"), F.concat("entry_host", "entry_path")).alias("rule"), "verdict"),
                 rank).alias("found")).select("host", "path", "found.*"), "url-verdicts")
    return urls.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
