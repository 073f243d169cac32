"""Judges urls by allow and block rules for hosts and paths.

A rule names a host and the beginning of a path.  It fits that host and all its
subdomains, where the url's path begins as the rule's does; of several, the
longest decides.  Rule lists run to millions of entries, so workers don't hold them:
they lie in one file per machine, sorted by the 64-bit xxhash of each rule, which all
workers map into memory and search in binary steps, a batch of urls at a time.
Equal hashes are confirmed by the stored rule itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
JUDGED = ["page_id", "host", "path", "rule", "verdict"]


@dataclass(frozen=True)
class Rule:
    """``host`` in lower case, the beginning of a path (empty for any), and ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


def _digests(texts: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) for text in texts], np.uint64)


def rule_table(rules: Iterable[Rule]) -> pa.Table:
    """Rules and their hosts by ascending hash: ``key, text, verdict, lengths``.

    A rule's text is its host and path.  The entry of a host says how long the paths of its
    rules are, so that only beginnings of those lengths have to be looked up.
    Of rules with the same host and path, the last counts.
    """
    verdicts: dict[str, str] = {}
    lengths: dict[str, set[int]] = {}
    for rule in rules:
        verdicts[rule.host + rule.path] = rule.verdict
        lengths.setdefault(rule.host, set()).add(len(rule.path))
    texts = list(verdicts | lengths)
    table = pa.table(
        {
            "key": pa.array(_digests(texts), pa.uint64()),
            "text": pa.array(texts, pa.string()),
            "verdict": pa.array([verdicts.get(t) for t in texts], pa.string()),
            "lengths": pa.array([sorted(lengths.get(t, ())) for t in texts], pa.list_(pa.int32())),
        }
    )
    return table.sort_by("key").combine_chunks()


def share_rules(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Gives every machine a file with the rules; returns its name there.

    The file is first written to the shared checkpoint folder.
    """
    table = rule_table(rules)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=max(1, len(table)))
    path = f"{run_folder(spark, 'url-rules')}/{uuid.uuid4().hex}.arrow"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(sink.getvalue()))
    out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


class RuleFile:
    """A file of rules, mapped into memory."""

    def __init__(self, table: pa.Table):
        self._table = table
        self._keys = table.column("key").chunk(0).to_numpy() if len(table) else np.zeros(0, np.uint64)

    @staticmethod
    def open(path: str) -> RuleFile:
        return RuleFile(pa.ipc.open_file(pa.memory_map(path)).read_all())

    def find(self, texts: list[str]) -> np.ndarray:
        """The entry of each text, or -1."""
        digests = _digests(texts)
        place = np.searchsorted(self._keys, digests)
        found = np.full(len(texts), -1)
        left = np.arange(len(texts))
        # Entries with equal hashes lie side by side.
        while True:
            left = left[place[left] < len(self._keys)]
            left = left[self._keys[place[left]] == digests[left]]
            if not len(left):
                return found
            stored = self._table.column("text").take(pa.array(place[left])).to_pylist()
            same = np.array([s == texts[i] for s, i in zip(stored, left.tolist())], bool)
            found[left[same]] = place[left[same]]
            left = left[~same]
            place[left] += 1

    def of(self, column: str, entries: np.ndarray) -> list:
        """A column's values for entries; None for -1."""
        return self._table.column(column).take(pa.array(entries, mask=entries < 0)).to_pylist()


def longest_rules(rules: RuleFile, hosts: pa.Array, paths: list[str]) -> np.ndarray:
    """For each url the entry of the longest rule that fits, or -1.

    Of two equally long rules, the one with the longer host is taken.
    """
    known = pc.dictionary_encode(hosts)
    ends = []
    for number, host in enumerate(known.dictionary.to_pylist()):
        labels = host.split(".")
        ends += [(number, ".".join(labels[i:])) for i in range(len(labels))]
    entries = rules.find([end for _, end in ends])
    to_try: dict[int, list[tuple[str, list[int]]]] = {}
    for (number, end), lengths in zip(ends, rules.of("lengths", entries)):
        if lengths:
            to_try.setdefault(number, []).append((end, lengths))
    urls, texts = [], []
    for url, (number, path) in enumerate(zip(known.indices.to_pylist(), paths)):
        for end, lengths in to_try.get(number, ()):
            fitting = [end + path[:n] for n in lengths if n <= len(path)]
            texts += fitting
            urls += [url] * len(fitting)
    found = np.full(len(paths), -1)
    longest = [-1] * len(paths)
    for url, text, entry in zip(urls, texts, rules.find(texts).tolist()):
        # Longer hosts come first.
        if entry >= 0 and len(text) > longest[url]:
            found[url], longest[url] = entry, len(text)
    return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; the path goes on up to ``?``, ``#`` or the end.  Both are empty for a null url or one
    without ``://``.  ``rule`` is the host and path of the rule that decides; where none fits
    it is null and the verdict is ``otherwise``.  Repeated rows are judged each, and other
    columns of ``pages`` are not read.
    """
    name = share_rules(pages.sparkSession, rules)
    part = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    cut = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, part, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, part, 2).alias("path"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = RuleFile.open(SparkFiles.get(name))
        for batch in batches:
            found = longest_rules(shared, batch.column("host"), batch.column("path").to_pylist())
            verdicts = [verdict or otherwise for verdict in shared.of("verdict", found)]
            rule = pa.array(shared.of("text", found), pa.string())
            yield pa.record_batch([*batch.columns, rule, pa.array(verdicts, pa.string())], JUDGED)

    kind = pages.schema["page_id"].dataType.simpleString()
    return cut.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
