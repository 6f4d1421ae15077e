"""Benchmark decontamination: find and remove passages of test items in a training corpus.

Every run of ten words of a test item is a window. The hashes of all windows go
to every task, which slides over the words of its texts, looks each run up and
verifies a hit by a 128-bit digest of its words. A benchmark too large for one
such set is searched in several passes, each with a part of the windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waitline.llm import wordhash

WINDOW_WORDS = 10
#: Windows searched in one pass: about 35 bytes each in every task.
PASS_WINDOWS = 2_000_000
#: Documents with a larger share of leaked words go as a whole.
DROP_SHARE = 0.5

#: Word bytes of lower-cased text: digits, a-z and everything beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
LEAK = ("struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, "
        "items: array<string>>")


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` word hashes."""
    out = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        out = out * _FACTOR + words[k:k + len(out)]
    return wordhash.mix(out)


def _digest(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> bytes:
    return blake2b(b" ".join(data[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist())), digest_size=16).digest()


def _item_windows(width: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = wordhash.text_bytes(batch.column(1))
            for item, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                part = wordhash.LOWER[data[a:b]]
                first, last, _ = wordhash.word_bounds(part, np.array([0, len(part)]), WORD_BYTES)
                own = min(width, len(first))
                hashes = _run_hashes(wordhash.word_hashes(part, first, last), own) if own else np.zeros(0, np.uint64)
                for k in range(0, len(hashes), 50_000):
                    some = range(k, min(k + 50_000, len(hashes)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(some), pa.string()), pa.array([own] * len(some), pa.int32()),
                         pa.array(hashes[k:k + 50_000].view(np.int64)),
                         pa.array([_digest(part, first[i:i + own], last[i:i + own]) for i in some], pa.binary())],
                        ["item", "width", "hash", "digest"])
    return windows


class WindowSet:
    """Hashed windows of test items, by their number of words."""

    def __init__(self, rows: list):
        self.items = sorted({r.item for r in rows})
        number = {item: k for k, item in enumerate(self.items)}
        self.of: dict[tuple[int, int, bytes], list[int]] = {}
        for r in rows:
            self.of.setdefault((r.width, r.hash, bytes(r.digest)), []).append(number[r.item])
        self.hashes, self.maybe = {}, {}
        for width in sorted({r.width for r in rows}):
            own = np.unique(np.array([h for w, h, _ in self.of if w == width], dtype=np.int64).view(np.uint64))
            # One bit per slot tells most runs apart from all windows without a search.
            maybe = np.zeros(1 << max(16, (len(own) * 16).bit_length()), dtype=bool)
            maybe[own & np.uint64(len(maybe) - 1)] = True
            self.hashes[width], self.maybe[width] = own, maybe

    def hits(self, data: np.ndarray, first: np.ndarray, last: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, list[int]]]:
        """(row, first word, its width, items) of every window in a block of texts."""
        words = wordhash.word_hashes(data, first, last)
        for width, own in self.hashes.items():
            runs = _run_hashes(words, width)
            at = np.flatnonzero(self.maybe[width][runs & np.uint64(len(self.maybe[width]) - 1)])
            place = np.minimum(np.searchsorted(own, runs[at]), len(own) - 1)
            at = at[own[place] == runs[at]]
            row = np.searchsorted(rows, at, side="right") - 1
            inside = at + width <= rows[row + 1]
            for k, r in zip(at[inside].tolist(), row[inside].tolist()):
                found = self.of.get((width, int(runs[k].view(np.int64)), _digest(data, first[k:k + width], last[k:k + width])))
                if found:
                    yield r, k, width, found


def _merged(spans: list[tuple[int, int, int, int]]) -> list[dict]:
    """Spans (first word, word after the last, first character, character after the last) without overlaps."""
    out: list[list[int]] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            if span[1] > out[-1][1]:
                out[-1][1], out[-1][3] = span[1], span[3]
        else:
            out.append(list(span))
    return [dict(zip(("first", "last", "start", "end"), s)) for s in out]


def _scan(windows: WindowSet, text_at: int, leak_at: int):
    """Merge the hits of ``windows`` into the leak column of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = wordhash.text_bytes(batch.column(text_at))
            known = batch.column(leak_at).to_pylist()
            for a, b in wordhash.blocks(offsets):
                part = wordhash.LOWER[data[offsets[a]:offsets[b]]]
                bounds = offsets[a:b + 1] - offsets[a]
                first, last, rows = wordhash.word_bounds(part, bounds, WORD_BYTES)
                found: dict[int, tuple[list, set]] = {}
                for row, k, width, items in windows.hits(part, first, last, rows):
                    spans, names = found.setdefault(row, ([], set()))
                    names.update(items)
                    if spans and spans[-1][0] <= k <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], k + width)
                    else:
                        spans.append([k, k + width])
                for row in range(b - a):
                    old = known[a + row] or {"spans": [], "items": []}
                    spans, items = old["spans"], old["items"]
                    if row in found:
                        # Bytes that continue a character don't start one: this counts characters.
                        chars = np.cumsum((part[bounds[row]:bounds[row + 1]] & 0xC0) != 0x80)
                        new = [(i - rows[row], j - rows[row], int(chars[first[i] - bounds[row]]) - 1, int(chars[last[j - 1] - 1 - bounds[row]]))
                               for i, j in found[row][0]]
                        spans = _merged([*(tuple(s.values()) for s in spans), *(tuple(map(int, s)) for s in new)])
                        items = sorted({*items, *(windows.items[i] for i in found[row][1])})
                    known[a + row] = {"n_words": int(rows[row + 1] - rows[row]), "spans": spans, "items": items}
            columns = [pa.array(known, batch.schema.field(i).type) if i == leak_at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               width: int = WINDOW_WORDS, pass_windows: int = PASS_WINDOWS, leak_col: str = "leak") -> DataFrame:
    """``docs`` with a column ``leak_col``: the passages of ``benchmark`` items that each text holds.

    It has ``n_words``, ``spans`` (first word and the word after the last, first
    character and the one after the last, all from 0; merged where they touch) and
    the sorted ``items`` found. Words are runs of letters, digits and characters
    beyond ASCII; only A-Z are lower-cased. An item of fewer than ``width`` words is
    one window; null and empty texts have none. Rows of one item id add up, and items
    without an id are named "". Rows of ``docs`` stay as they are, repeated ones
    included; a column of theirs named ``leak_col`` is an error.
    """
    if leak_col in docs.columns:
        raise ValueError(f"the texts already have a column {leak_col}; choose another name")
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), item_text_col)
    windows = items.mapInArrow(_item_windows(width), "item string, width int, hash long, digest binary").distinct().persist()
    try:
        passes = max(1, -(-windows.count() // pass_windows))
        out = docs.withColumn(leak_col, F.lit(None).cast(LEAK))
        schema = StructType(out.schema.fields)
        part = F.pmod(F.xxhash64("item", "hash"), F.lit(passes))
        for k in range(passes):
            found = WindowSet(windows.filter(part == k).collect())
            out = out.mapInArrow(_scan(found, docs.columns.index(text_col), len(docs.columns)), schema)
        return out
    finally:
        windows.unpersist()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", drop_share: float = DROP_SHARE, **options) -> DataFrame:
    """``docs`` without benchmark passages, columns as before.

    A text with more than ``drop_share`` of its words in such passages goes as a
    whole; others lose the passages, from the first letter to the last. Texts without
    one stay as they are, null and empty ones included.
    """
    leak = next(name for name in ("leak", *(f"leak_{k}" for k in range(len(docs.columns) + 1))) if name not in docs.columns)
    spans = F.col(f"{leak}.spans")
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text_col).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(F.col(text_col), (a + 1).cast("int"), (b - a).cast("int")))
    found = find_leaks(docs, benchmark, text_col, leak_col=leak, **options)
    return (found.filter(hit <= drop_share * F.col(f"{leak}.n_words"))
            .withColumn(text_col, F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(F.col(text_col)))
            .select(*docs.columns))


def document_leaks(spark, tables_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.aggregate("leak.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "leak.n_words", hit.alias("n_hit"), F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
