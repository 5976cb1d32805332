"""Judge URLs by a list of host and path rules.

The list is one file: the rules' 64-bit xxHash digests in ascending order,
where each rule's text ends, whether it blocks, then the texts. Each executor
gets a copy, which its tasks map into memory and share. A URL's possible
rules (every parent domain with every path prefix of a length that rules have)
are looked up together by binary search, and the stored texts confirm
them, so colliding digests can't cause a verdict.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans.tables import read_table
from larkspur.session import fresh_work_dir

#: Host, path and verdict.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: For URLs that no rule fits.
DEFAULT_VERDICT = "allow"

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows the first `://`: the host in lower case, and the path. Both empty without one."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def _digest(rule: bytes) -> int:
    return xxhash.xxh64_intdigest(rule, seed=42)


class RuleFile:
    """A rule list as written by `write_rules`, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count, lengths = (int(x) for x in data[:16].view(np.uint64))
        at = 16
        self.digests = data[at : (at := at + 8 * count)].view(np.uint64)
        self.ends = data[at : (at := at + 8 * count)].view(np.int64)
        self.path_lengths = data[at : (at := at + 8 * lengths)].view(np.int64).tolist()
        self.blocks = data[at : (at := at + count)]
        self.texts = data[at:]

    def text(self, i: int) -> bytes:
        return self.texts[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes()

    def _candidates(self, host: str, path: str) -> list[bytes]:
        domains = [host[i:] for i in (0, *(m.end() for m in re.finditer(r"\.", host)))] if host else []
        prefixes = [path[:n] for n in self.path_lengths if n <= len(path)]
        return [f"{domain}\n{prefix}".encode() for domain in domains for prefix in prefixes]

    def judge(self, parts: list[tuple[str, str]]) -> list[tuple[str, bool] | None]:
        """For each host and path the longest fitting rule, and whether it blocks."""
        candidates = [self._candidates(host, path) for host, path in parts]
        flat = [rule for own in candidates for rule in own]
        digests = np.fromiter(map(_digest, flat), dtype=np.uint64, count=len(flat))
        first, last = (np.searchsorted(self.digests, digests, side=side) for side in ("left", "right"))
        owner = np.repeat(np.arange(len(parts)), [len(own) for own in candidates])
        found: list[tuple[str, bool] | None] = [None] * len(parts)
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):
                rule, best = flat[i].decode().replace("\n", "", 1), found[owner[i]]
                if self.text(at) == flat[i] and (best is None or len(rule) > len(best[0])):
                    found[owner[i]] = rule, bool(self.blocks[at])
        return found


def write_rules(rules: DataFrame) -> str:
    """Write (host, path, verdict) as a rule file that tasks find by the returned name.

    Hosts are taken in lower case. Rules with a null are left out. A rule that is
    given twice blocks if either does. The list passes through the driver, in
    order of its digests, at about its own size.
    """
    spark = rules.sparkSession
    text = F.concat(F.lower("host"), F.lit("\n"), F.col("path"))
    listed = (
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy(text.alias("rule")).agg(F.max(F.col("verdict") == "block").alias("block"), F.max(F.length("path")).alias("n"))
        .withColumn("digest", F.xxhash64("rule"))
        .orderBy(F.col("digest") < 0, "digest", "rule")
    )
    digests, sizes, blocks, lengths, texts = [], [], bytearray(), set(), bytearray()
    for row in listed.toLocalIterator():
        own = row["rule"].encode()
        digests.append(row["digest"])
        sizes.append(len(own))
        blocks.append(row["block"])
        lengths.add(row["n"])
        texts += own
    content = b"".join((
        np.array([len(digests), len(lengths)], dtype=np.int64).tobytes(), np.array(digests, dtype=np.int64).tobytes(),
        np.cumsum(sizes, dtype=np.int64).tobytes(), np.array(sorted(lengths), dtype=np.int64).tobytes(), blocks, texts,
    ))
    name = f"url-rules-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_work_dir(spark, "url-rules"), name)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    for begin in range(0, len(content), 2**20):
        out.write(bytearray(content[begin : begin + 2**20]))
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """`urls` with `host`, `path`, `rule` and `verdict` for its column url.

    A rule fits its host and all subdomains of it if the URL's path starts with the
    rule's path. The longest one gives the verdict (allow or block); without any, rule is
    null and the verdict `default`. A null URL, or one without `://`, has an empty host and path,
    which no rule fits. Columns of `urls` with these names are replaced.
    """
    name = write_rules(rules)
    urls = urls.drop("host", "path", "rule", "verdict")
    text = F.lit(None).cast("string")
    schema = urls.withColumns({"host": text, "path": text, "rule": text, "verdict": text}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleFile(SparkFiles.get(name))
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column("url").to_pylist()]
            found = known.judge(parts)
            added = (
                [host for host, _ in parts], [path for _, path in parts], [x and x[0] for x in found],
                [default if x is None else "block" if x[1] else "allow" for x in found],
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.string()) for x in added)], schema.names)

    return urls.mapInArrow(judge, schema)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the default rules on every page's URL."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
