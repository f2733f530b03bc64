"""Allow and block rules for web addresses in a sorted digest array.

Rules are kept as one file: the sorted 64-bit digests of their strings, then the strings
themselves. Tasks map the file into memory, look up all candidates of a batch by binary
search at once, and compare the stored strings, so two strings with one digest are never
mixed up. The file is as large as the rule list and is read page by page, not loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.sinks import run_folder

ALLOW, BLOCK = "allow", "block"


def digest_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """The array's bytes for (address, verdict) rules, an address being a host, `/` and any path prefix.

    Layout: the number of rules; then, sorted by digest, the digests, where each string
    ends, and the verdicts as bytes; then the strings. Later repeats of a rule are ignored.
    """
    verdicts: dict[str, str] = {}
    for address, verdict in rules:
        verdicts.setdefault(address, verdict)
    entries = sorted((xxhash.xxh64_intdigest(a.encode()), a.encode(), v == ALLOW) for a, v in verdicts.items())
    digests = np.array([d for d, _, _ in entries], "<u8")
    ends = np.cumsum([len(a) for _, a, _ in entries], dtype="<u8") if entries else np.zeros(0, "<u8")
    allowed = np.array([v for _, _, v in entries], np.uint8)
    return np.array([len(entries)], "<u8").tobytes() + digests.tobytes() + ends.tobytes() + allowed.tobytes() + b"".join(a for _, a, _ in entries)


class DigestArray:
    """A rule file, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<u8")[0])
        self.digests, self.ends = data[8 : 8 + 8 * n].view("<u8"), data[8 + 8 * n : 8 + 16 * n].view("<u8")
        self.allowed, self.strings = data[8 + 16 * n : 8 + 17 * n], data[8 + 17 * n :]

    def find(self, addresses: list[str]) -> np.ndarray:
        """The rule number of each address, or -1."""
        found = np.full(len(addresses), -1)
        if not len(self.digests) or not addresses:
            return found
        keys = np.fromiter((xxhash.xxh64_intdigest(a.encode()) for a in addresses), np.uint64, len(addresses))
        at = np.searchsorted(self.digests, keys)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys):
            k = int(at[i])
            while k < len(self.digests) and self.digests[k] == keys[i]:  # strings may share a digest
                start = int(self.ends[k - 1]) if k else 0
                if self.strings[start : int(self.ends[k])].tobytes() == addresses[i].encode():
                    found[i] = k
                    break
                k += 1
        return found


@lru_cache(maxsize=4)
def _array(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def publish(spark: SparkSession, data: bytes) -> str:
    """Write a rule file to the shared folder and let every executor fetch it; returns its name."""
    name = f"rules-{uuid.uuid4().hex}.bin"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'url-rules')}/{name}")
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    stream.write(data)
    stream.close()
    context.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], blocked_hosts: Iterable[str] = ()) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address.

    Returns (page_id, host, path, rule, verdict). A rule fits its host and all subdomains
    if the path starts with the rule's; the longest fitting rule wins, and of equally long
    ones that with the longer host. Without one, hosts in `blocked_hosts` and their
    subdomains are blocked and all others allowed. Null addresses and those without `://`
    have an empty host and path and are allowed.
    """
    rules = list(rules)
    lengths = sorted({len(address) - address.index("/") for address, _ in rules})
    name = publish(pages.sparkSession, digest_file([*rules, *((host, BLOCK) for host in blocked_hosts)]))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        array, probes, owners = _array(name), [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            while host:
                prefixes = {path[:n] for n in lengths if len(path) >= n}
                probes += [host, *(host + prefix for prefix in prefixes)]
                owners += [i] * (len(prefixes) + 1)
                host = host.partition(".")[2]
        best: list[tuple | None] = [None] * len(hosts)
        found = array.find(probes)
        for k in np.flatnonzero(found >= 0):
            address = probes[k]
            rank = ("/" in address, len(address), address.find("/"))
            if best[owners[k]] is None or rank > best[owners[k]][0]:
                best[owners[k]] = rank, address, ALLOW if array.allowed[found[k]] else BLOCK
        return pd.DataFrame({
            "rule": [b[1] if b and b[0][0] else None for b in best], "verdict": [b[2] if b else ALLOW for b in best]
        }, dtype=object)

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    address = pages.select("page_id", F.coalesce(after, F.lit("")).alias("address"))
    split = address.select(
        "page_id",
        F.regexp_extract("address", r"(?s)^[^/?#]*", 0).alias("given"),
        F.regexp_extract("address", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        split.select("page_id", F.translate("given", upper, lower).alias("host"), "path")
        .withColumn("judged", judged("host", "path"))
        .select("page_id", "host", "path", "judged.rule", "judged.verdict")
    )
