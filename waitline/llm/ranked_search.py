"""Ranked lexical search over an inverted index in shards, by Block-Max MaxScore.

Each task turns its texts into shards of bounded size: per term the documents
that hold it, in compressed blocks that carry bounds of their best match. The
bounds don't depend on corpus figures, so shards can be added later. A query
splits its terms: documents with only weak ones can't reach the top, so only the
lists of the others (the essential ones) are read through. The block bounds of
the weak terms reject most candidates before their blocks are decompressed. The
best matches of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.llm import wordhash
from waitline.llm.benchmark_leaks import WORD_BYTES
from waitline.session import work_dir

#: A shard is closed at this many words (about 25 MB of text); one longer text has its own.
SHARD_WORDS = 4_000_000
BLOCK_DOCS = 128
#: Documents scored between two updates of the threshold.
STRIDE = 4096
#: Query terms shipped to every task in one pass; more queries take more passes.
PASS_TERMS = 500_000
#: Each block keeps the highest count and the shortest document for counts of 1, 2 to 3, and 4 or more.
COUNT_CLASSES = (1, 2, 4)
#: What the index knows of a block: its last document, where its bytes end, and per class the two bounds.
BLOCK = np.dtype([("last", "<i4"), ("end", "<i4"), ("count", "<i4", len(COUNT_CLASSES)), ("words", "<i4", len(COUNT_CLASSES))])
_MISSING_ID = np.iinfo(np.int64).max

INDEX = "shard long, term string, docs long, words long, blocks binary, postings binary"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers as bytes of seven bits, the high bit set on all but a number's last; and the end of each."""
    sizes = np.ones(len(values), dtype=np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >= 1 << bits
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(5):
        more = sizes > k
        out[ends[more] - sizes[more] + k] = ((values[more] >> (7 * k)) & 127) | np.where(sizes[more] > k + 1, 128, 0)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` made ``data`` of."""
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1])
    shift = np.arange(len(data)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * shift), first) if len(data) else np.zeros(0, np.int64)


def _gather(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The slices of ``data`` as a string column."""
    offsets = np.concatenate([[0], np.cumsum(last - first)])
    at = np.repeat(first - offsets[:-1], last - first) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


class ShardWriter:
    """Collects texts and writes them out as the index rows of one shard."""

    def __init__(self, shard: int):
        self.shard, self.words = shard, 0
        self.ids, self.sizes, self.postings, self.terms = [], [], [], []

    def add(self, ids: np.ndarray, part: np.ndarray, bounds: np.ndarray) -> None:
        """Texts given by their lower-cased bytes ``part`` and their offsets in it."""
        first, last, rows = wordhash.word_bounds(part, bounds, WORD_BYTES)
        start = sum(map(len, self.ids))
        sizes = np.diff(rows)
        hashes = wordhash.word_hashes(part, first, last)
        order = np.argsort(hashes, kind="stable")
        doc = np.repeat(np.arange(start, start + len(sizes), dtype=np.int64), sizes)[order]
        hashes = hashes[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(fresh)
        self.postings.append((hashes[at], doc[at], np.diff(np.append(at, len(order)))))
        new = at[np.append(True, hashes[at][1:] != hashes[at][:-1])] if len(at) else at
        self.terms.append((hashes[new], _gather(part, first[order[new]], last[order[new]])))
        self.ids.append(ids)
        self.sizes.append(sizes)
        self.words += len(first)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row with the ids and lengths of all documents, then one per term."""
        ids, sizes = np.concatenate(self.ids), np.concatenate(self.sizes).astype(np.int64)
        yield self._batch(pa.nulls(1, pa.string()), [int((sizes > 0).sum())], [self.words], pa.nulls(1, pa.binary()),
                          pa.array([np.concatenate([ids, sizes]).tobytes()], pa.binary()))
        hashes, doc, count = (np.concatenate(c) for c in zip(*self.postings))
        if not len(hashes):
            return
        order = np.argsort(hashes, kind="stable")
        hashes, doc, count = hashes[order], doc[order], count[order]
        known = np.concatenate([h for h, _ in self.terms])
        _, one = np.unique(known, return_index=True)
        terms = pa.chunked_array([t for _, t in self.terms]).take(pa.array(one)).cast(pa.string()).combine_chunks()

        start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sizes_of = np.diff(np.append(start, len(hashes)))
        place = np.arange(len(hashes)) - np.repeat(start, sizes_of)
        block = np.flatnonzero(place % BLOCK_DOCS == 0)
        block_ends = np.append(block[1:], len(hashes))
        step = np.diff(doc, prepend=0)
        step[start] = doc[start]
        data, ends = pack(np.stack([step, count], axis=1).ravel())
        ends = ends[1::2]
        term_of = np.searchsorted(start, block, side="right") - 1
        blocks_at = np.append(np.searchsorted(term_of, np.arange(len(start))), len(block))
        begins = np.append(0, ends[np.append(start[1:], len(hashes)) - 1])
        blocks = np.zeros(len(block), dtype=BLOCK)
        blocks["last"], blocks["end"] = doc[block_ends - 1], ends[block_ends - 1] - begins[term_of]
        for k, low in enumerate(COUNT_CLASSES):
            own = (count >= low) & (count < COUNT_CLASSES[k + 1] if k + 1 < len(COUNT_CLASSES) else True)
            blocks["count"][:, k] = np.maximum.reduceat(np.where(own, count, 0), block)
            blocks["words"][:, k] = np.minimum.reduceat(np.where(own, sizes[doc], np.iinfo(np.int32).max), block)

        def slices(data, ends):
            return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [
                None, pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(data[ends[0]:ends[-1]])])
        for a in range(0, len(start), 20_000):
            b = min(a + 20_000, len(start))
            yield self._batch(terms.slice(a, b - a), sizes_of[a:b], np.zeros(b - a, np.int64),
                              slices(blocks.view(np.uint8), blocks_at[a:b + 1] * BLOCK.itemsize), slices(data, begins[a:b + 1]))

    def _batch(self, terms, docs, words, blocks, postings) -> pa.RecordBatch:
        shard = pa.array(np.full(len(terms), self.shard, np.int64))
        return pa.RecordBatch.from_arrays([shard, terms, pa.array(docs, pa.int64()), pa.array(words, pa.int64()), blocks, postings],
                                          ["shard", "term", "docs", "words", "blocks", "postings"])


def _shards(shard_words: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId() << 32
        writer = ShardWriter(shard)
        for batch in batches:
            data, offsets = wordhash.text_bytes(batch.column(1))
            ids = batch.column(0).fill_null(_MISSING_ID).to_numpy(zero_copy_only=False)
            for a, b in wordhash.blocks(offsets):
                writer.add(ids[a:b], wordhash.LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a])
                if writer.words >= shard_words:
                    yield from writer.rows()
                    shard += 1
                    writer = ShardWriter(shard)
        if writer.ids:
            yield from writer.rows()
    return shards


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shard_words: int = SHARD_WORDS) -> None:
    """Write the search index of all texts of ``docs`` to the new folder ``path``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. Ids are whole numbers. Null and empty texts have no terms.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(_shards(shard_words), INDEX).write.parquet(path)


class Posting:
    """One term's documents in a shard, decompressed block by block as needed."""

    def __init__(self, row: dict, weight: int, norms: np.ndarray, norm_of):
        blocks = np.frombuffer(row["blocks"], dtype=BLOCK)
        self.last, self.ends = blocks["last"].astype(np.int64), np.append(0, blocks["end"])
        self.data = np.frombuffer(row["postings"], dtype=np.uint8)
        self.weight, self.norms = weight, norms
        count = blocks["count"].astype(np.int64)
        self.bounds = np.append(weight * self._match(count, norm_of(np.where(count > 0, blocks["words"], 1).astype(np.int64))).max(axis=1), 0)
        self.bound = int(self.bounds.max())
        self.known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _match(count, norm):
        return 1_000_000_000 * count // (1000 * count + 8 * norm)

    def read(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the blocks from ``a`` to before ``b``; queries of a shard share them."""
        if (a, b) not in self.known:
            pairs = unpack(self.data[self.ends[a]:self.ends[b]])
            doc = np.cumsum(pairs[::2]) + (self.last[a - 1] if a else 0)
            self.known[a, b] = doc, self.weight * self._match(pairs[1::2], self.norms[doc])
        return self.known[a, b]


def best_matches(lists: list[Posting], ids: np.ndarray, k: int, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents of a shard; equal scores by id."""
    lists = sorted(lists, key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists])
    top, scores, threshold = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for low in range(0, len(ids), stride):
        # Documents that hold only terms before ``essential`` stay below the threshold.
        essential = int(np.searchsorted(reach, threshold))
        if essential == len(lists):
            break
        total = np.zeros(min(stride, len(ids) - low), dtype=np.int64)
        for p in lists[essential:]:
            a, b = np.searchsorted(p.last, [low, low + len(total) - 1])
            if a < len(p.last):
                doc, own = p.read(int(a), min(int(b) + 1, len(p.last)))
                x, y = np.searchsorted(doc, [low, low + len(total)])
                total[doc[x:y] - low] += own[x:y]
        doc = np.flatnonzero(total)
        total, doc = total[doc], doc + low
        for n in range(essential - 1, -1, -1):
            p, rest = lists[n], int(reach[n - 1]) if n else 0
            at = np.searchsorted(p.last, doc)
            able = total + p.bounds[at] + rest >= threshold
            doc, total, at = doc[able], total[able], at[able]
            for own_block in np.unique(at[at < len(p.last)]).tolist():
                mine = np.flatnonzero(at == own_block)
                held, own = p.read(own_block, own_block + 1)
                place = np.minimum(np.searchsorted(held, doc[mine]), len(held) - 1)
                total[mine] += np.where(held[place] == doc[mine], own[place], 0)
        able = total >= threshold
        top, scores = np.append(top, doc[able]), np.append(scores, total[able])
        order = np.lexsort((ids[top], -scores))[:k]
        top, scores = top[order], scores[order]
        if len(top) == k:
            threshold = max(threshold, int(scores[-1]))
    return ids[top], scores


def _search_shard(queries: list[tuple[str, list[str]]], weights: dict[str, int], n_docs: int, n_words: int, k: int, stride: int):
    def norm_of(words):
        return 10 + 90 * words * n_docs // n_words

    def search(shard: pa.Table) -> pa.Table:
        rows = shard.select(["term", "blocks", "postings"]).to_pylist()
        texts = np.frombuffer(next(r["postings"] for r in rows if r["term"] is None), dtype=np.int64)
        ids, norms = texts[:len(texts) // 2], norm_of(texts[len(texts) // 2:])
        lists = {r["term"]: Posting(r, weights[r["term"]], norms, norm_of) for r in rows if weights.get(r["term"])}
        out = []
        for item, terms in queries:
            own = [lists[t] for t in terms if t in lists]
            if own:
                out += [(item, None if i == _MISSING_ID else i, s) for i, s in zip(*(x.tolist() for x in best_matches(own, ids, k, stride)))]
        item, doc, score = zip(*out) if out else ((), (), ())
        return pa.table({"item": pa.array(item, pa.string()), "doc_id": pa.array(doc, pa.int64()), "score": pa.array(score, pa.int64())})
    return search


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, item_col: str = "item_id", text_col: str = "text",
                 pass_terms: int = PASS_TERMS, stride: int = STRIDE) -> DataFrame:
    """The ``k`` best documents of ``index`` for every query: ``item_col, rank, doc_id, score``.

    A term counts once per query. Its weight falls with the number of documents that
    hold it; a match gains with the term's count in the document and loses with the
    document's length. All sums are whole numbers, so ranks are exact. Equal scores are
    ranked by ascending id, documents without an id last; repeated documents count each.
    Only scores above 0 are returned. Queries that share an id are one; queries without
    terms find nothing.
    """
    kind = queries.schema[item_col].dataType
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    lowered = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = (queries.filter(F.col(text_col).isNotNull() & F.col(item_col).isNotNull())
             .select(F.col(item_col).cast("string").alias("item"), F.explode(F.regexp_extract_all(text_col, F.lit(word), F.lit(0))).alias("word"))
             .select("item", lowered.alias("term")).distinct())
    size = index.filter("term is null").agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = size[0] or 0, size[1] or 0
    passes = max(1, -(-asked.count() // pass_terms))
    found = None
    for part in range(passes):
        mine = asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == part)
        terms = mine.select("term").distinct()
        held = index.join(F.broadcast(terms), "term", "left_semi")
        weights = {r.term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.df + 1)))
                   for r in held.groupBy("term").agg(F.sum("docs").alias("df")).collect()}
        texts = [(r.item, r.terms) for r in mine.groupBy("item").agg(F.sort_array(F.collect_list("term")).alias("terms")).collect()]
        search = _search_shard(texts, weights, n_docs, max(n_words, 1), k, stride)
        best = (held.select(*index.columns).unionByName(index.filter("term is null"))
                .groupBy("shard").applyInArrow(search, "item string, doc_id long, score long"))
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("item").cast(kind).alias(item_col), "rank", "doc_id", "score"))


def benchmark_sources(spark, tables_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, to look for its sources and paraphrases."""
    path = work_dir(spark, "search-index") + "/index"
    write_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return search_index(spark.read.parquet(path), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
