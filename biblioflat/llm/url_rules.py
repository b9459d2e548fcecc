"""URL filter over a sorted array of rule digests.

Rules such as `example.net/en/` are kept in one file: their 64-bit xxhash keys in order, and the rule
strings. Tasks map the file into memory, look up the keys of a URL's host suffixes and path beginnings by
binary search over a whole batch, and compare the stored strings, so that colliding keys do no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.tables import read_table
from biblioflat.session import work_location

#: action, host followed by the beginning of the path
DEFAULT_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_PARTS = re.compile(r"[^/?#]*")
_PATH = re.compile(r"[^?#]*")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host (A to Z only) and path; both empty for null or a text without `://`."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = _PARTS.match(rest)[0]
    lower = host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return lower, _PATH.match(rest, len(host))[0]


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The file's bytes: four counts, keys, text offsets, actions (1: block), path lengths in use, rule texts.

    A rule without a slash gets one. Of a rule given twice, `block` holds.
    """
    actions: dict[bytes, bool] = {}
    for action, rule in rules:
        host, _, path = rule.partition("/")
        key = (host.lower() + "/" + path).encode()
        actions[key] = actions.get(key, False) or action == "block"
    order = sorted(actions, key=lambda r: (xxhash.xxh64_intdigest(r), r))
    lengths = sorted({len(r.decode().partition("/")[2]) + 1 for r in order})
    parts = [np.array([len(order), len(lengths), 0, 0], "<u8"), np.array([xxhash.xxh64_intdigest(r) for r in order], "<u8"),
             np.cumsum([0, *map(len, order)]).astype("<u8"), np.array([actions[r] for r in order], "<u8"), np.array(lengths, "<u8")]
    return b"".join(p.tobytes() for p in parts) + b"".join(order)


class RuleFile:
    """The memory-mapped rules."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        n, k = (int(x) for x in data[:16].view("<u8"))
        bounds = np.cumsum([32, 8 * n, 8 * (n + 1), 8 * n, 8 * k])
        self.keys, self.offsets, self.blocks, self.lengths = (data[a:b].view("<u8") for a, b in zip(bounds, bounds[1:]))
        self.text = data[bounds[-1]:]

    def match(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """For each host and path, the longest rule that fits and its verdict; the longer host wins a tie."""
        owner, probes, sizes = [], [], []
        lengths = self.lengths.tolist()
        for i, (host, path) in enumerate(urls):
            while host:
                for n in lengths:
                    if n > len(path):
                        break
                    owner.append(i)
                    probes.append((host + path[:n]).encode("utf-8", "surrogatepass"))
                    sizes.append((len(host) + n, len(host)))
                host = host.partition(".")[2]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), dtype=np.uint64, count=len(probes))
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        best: list[tuple | None] = [None] * len(urls)
        for p in np.flatnonzero(high > low).tolist():
            for at in range(int(low[p]), int(high[p])):
                if self.text[int(self.offsets[at]):int(self.offsets[at + 1])].tobytes() == probes[p]:
                    found = (*sizes[p], probes[p].decode(), "block" if self.blocks[at] else "allow")
                    best[owner[p]] = max(best[owner[p]] or found, found)
        return [b and b[2:] for b in best]


def _share(spark: SparkSession, data: bytes) -> str:
    """Puts a file on shared storage, registers it for all executors, and returns its name there."""
    sc = spark.sparkContext
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{work_location(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    for at in range(0, len(data), 1 << 24):
        out.write(bytearray(data[at:at + (1 << 24)]))
    out.close()
    sc.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, otherwise: str = "allow",
               max_rules_mb: int = 1024, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Columns page_id, host, path, rule and verdict for every row of `pages`.

    A rule fits its host and all subdomains where the path begins as the rule's does; the longest fitting
    rule decides. Without one, `rule` is null and the verdict is `otherwise`. A null url, or one without
    `://`, has an empty host and path. Repeated rows stay, other columns are not read. Rules of more than
    `max_rules_mb` raise ValueError.
    """
    data = pack_rules(rules)
    if len(data) > max_rules_mb << 20:
        raise ValueError(f"the rules take {len(data) >> 20} MB; the limit is {max_rules_mb} MB")
    name = _share(pages.sparkSession, data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleFile(SparkFiles.get(name))
        for batch in batches:
            urls = [split_url(u) for u in batch.column(1).to_pylist()]
            found = known.match(urls)
            columns = [[h for h, _ in urls], [p for _, p in urls], [f and f[0] for f in found], [f[1] if f else otherwise for f in found]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col), F.col(url_col).cast("string"))
            .mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string"))


def snapshot_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the URLs of all pages of a snapshot folder under the default rules."""
    return judge_urls(read_table(spark, root, "pages"))
