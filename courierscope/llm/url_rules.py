"""Judge URLs by allow and block rules on hosts and paths, as a sorted range join.

A host with its labels reversed turns "this host and all its subdomains" into
one interval of keys. Rules and URLs are sorted by key together, and a single
sweep over each range keeps a stack of the rules whose intervals are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierscope.workspace import checkpoint_root

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each closed by a dot: ``www.example.com`` gives ``com.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenRules:
    """The stack of hosts whose subdomain intervals hold the current key."""

    def __init__(self, entries: list[tuple[str, str, str, str]] = ()):
        self.hosts: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []
        for entry in entries:
            self.open(*entry)

    def advance(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.advance(key)
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}, set()))
        _, rules, lengths = self.hosts[-1]
        rules[path] = min((rule, verdict), rules.get(path, (rule, verdict)), key=lambda x: x[1] != "block")
        lengths.add(len(path))

    def entries(self) -> list[tuple[str, str, str, str]]:
        return [(key, path, *rule) for key, rules, _ in self.hosts for path, rule in rules.items()]

    def judge(self, path: str) -> tuple[str | None, str | None]:
        fits = [rules[path[:n]] for _, rules, lengths in self.hosts for n in lengths if path[:n] in rules]
        return max(fits, key=lambda x: len(x[0])) if fits else (None, None)


def _last_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range: its first key, and the rules that are open after its last one."""
    rules, first = _OpenRules(), None
    for batch in batches:
        if batch.num_rows:
            first = batch["key"][0].as_py() if first is None else first
            own = batch.filter(pc.equal(batch["kind"], 0))
            for entry in zip(*(own[x].to_pylist() for x in ("key", "path", "rule", "verdict")), strict=True):
                rules.open(*entry)
            rules.advance(batch["key"][-1].as_py())
    if first is not None:
        kind = pa.list_(pa.struct([(x, pa.string()) for x in ("key", "path", "rule", "verdict")]))
        entries = [dict(zip(("key", "path", "rule", "verdict"), x, strict=True)) for x in rules.entries()]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first]), pa.array([entries], kind)], names=["range", "first", "rules"])


def _sweep(seeds: dict[int, list[tuple[str, str, str, str]]], default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _OpenRules(seeds.get(TaskContext.get().partitionId(), ()))
        for batch in batches:
            found, verdicts = [], []
            for kind, key, path, rule, verdict in zip(*(batch[x].to_pylist() for x in ("kind", "key", "path", "rule", "verdict")), strict=True):
                if kind == 0:
                    rules.open(key, path, rule, verdict)
                else:
                    rules.advance(key)
                    name, judged = rules.judge(path)
                    found.append(name)
                    verdicts.append(judged or default)
            urls = batch.filter(pc.equal(batch["kind"], 1))
            yield pa.RecordBatch.from_arrays([urls["page_id"], urls["host"], urls["path"], pa.array(found, pa.string()), pa.array(verdicts, pa.string())], names=["page_id", "host", "path", "rule", "verdict"])

    return sweep


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``; other columns are ignored. A rule fits its host and all
    subdomains of it when the URL's path starts with the rule's path. Of two
    equal rules the one that blocks counts. URLs without a fitting rule, null
    and malformed ones among them, get ``default``.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (host and
    path of the deciding rule, else null) and ``verdict``.

    Both tables may be large: a host with a third of all pages is spread over
    several ranges by page. What a range needs from the ranges before it are
    the rules still open there, one set of nested hosts for each range.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    host, path = url_parts(F.col("url").cast("string"))
    urls = pages.select(F.lit(1).alias("kind"), F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.select("kind", host_key(F.col("host")).alias("key"), "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    own = rules.where("host is not null and path is not null and verdict is not null").withColumn("host", F.translate("host", _CAPITALS, _SMALL))
    own = own.select(F.lit(0).alias("kind"), host_key(F.col("host")).alias("key"), F.lit(None).cast("long").alias("page_id"), "host", "path", F.concat("host", "path").alias("rule"), "verdict")
    order = ["key", "kind", "page_id"]
    swept = urls.union(own).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    seeds, open_rules = {}, _OpenRules()
    for number, first, entries in sorted(swept.mapInArrow(_last_open, "range long, first string, rules array<struct<key:string,path:string,rule:string,verdict:string>>").collect()):
        open_rules.advance(first)
        seeds[number] = open_rules.entries()
        for entry in entries:
            open_rules.open(*entry)
    return swept.mapInArrow(_sweep(seeds, default), "page_id long, host string, path string, rule string, verdict string")
