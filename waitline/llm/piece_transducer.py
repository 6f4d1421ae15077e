"""SentencePiece encoding and decoding by a weighted transducer.

The model's pieces, its white-space normaliser and the byte fallback are compiled
into one table of weighted arcs. Composing it with an input gives a lattice of
pieces; the encoding is the lattice's shortest path (least total weight, ties to
the longest last piece). No piece spans a word's start, so texts are encoded
word by word, all different words of a block of texts at once.

Unigram models bring their own weights, negative log probabilities. The scores of
merge (BPE) models are ranks: the order in which neighbours merge. Their
transducer's state is the last piece, and an arc weighs infinitely much behind a
piece that merging would not have left beside it. Merging is local, so the one
path on which every border holds is the model's own encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waitline.llm import wordhash

MODEL_FILE = "piece_bpe_32k.model"
LONG_SEGMENT = 40
_P = 0x100000001B3
_SLOTS = 1 << 21
#: Borders between two pieces that a task remembers for long words.
KNOWN_BORDERS = 1 << 20


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _last_merge(piece: str, ranks: dict[str, float]) -> tuple[str, ...] | None:
    """The two parts that merge into ``piece`` at last, none for a character, None if merging never gives the piece."""
    parts, last = list(piece), ()
    while len(parts) > 1:
        rank, k = min((ranks.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == np.inf:
            return None
        last = (parts[k], parts[k + 1])
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return last


class PieceTransducer:
    """Arcs from byte strings to piece ids; spaces stand for the model's word mark."""

    def __init__(self, pieces: list[tuple[bytes, int, float]], byte_ids: np.ndarray, fallback: float,
                 merges: dict[int, tuple[int, int]] | None = None):
        """``merges`` gives the two parts of every merged piece; the weights of ``pieces`` are then ranks."""
        self.arcs = {p: (i, w) for p, i, w in pieces}
        self.lengths = sorted({len(p) for p in self.arcs})
        self.byte_ids, self.fallback = byte_ids, fallback
        self.power = np.cumprod(np.array([1] + [_P] * LONG_SEGMENT, np.uint64), dtype=np.uint64)
        self.keys, self.ids = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1, np.int32)
        self.weights = np.zeros(_SLOTS, np.float32)
        for p, (i, w) in self.arcs.items():
            key = 0
            for b in p:
                key = (key * _P + b + 1) % (1 << 64)
            slot = self._slot(np.array([key], np.uint64))[0]
            while self.ids[slot] >= 0:
                slot = (slot + 1) % _SLOTS
            self.keys[slot], self.ids[slot], self.weights[slot] = key, i, w
        size = int(max(i for i, _ in self.arcs.values())) + 1
        size = max(size, int(byte_ids.max()) + 1)
        text = [b""] * size
        for b, i in enumerate(byte_ids):
            text[i] = bytes([b])
        for p, (i, _) in self.arcs.items():
            text[i] = p
        self.sizes = np.array([len(t) for t in text])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.merges = merges is not None
        if self.merges:
            # Rank, parts and hash of every piece; single characters and bytes were never merged.
            self.rank, self.parts = np.full(size, -1.0, np.float32), np.zeros((size, 2), np.int32)
            self.hash = np.zeros(size, np.uint64)
            for i, parts in merges.items():
                self.rank[i], self.parts[i] = self.arcs[text[i]][1], parts
            for k in range(int(self.sizes.max())):
                on = np.flatnonzero(self.sizes > k)
                self.hash[on] = self.hash[on] * np.uint64(_P) + self.text[self.starts[on] + k] + np.uint64(1)
            self.known: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (wordhash.mix(keys) >> np.uint64(43)).astype(np.int64)

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=model_file)
        n = sp.get_piece_size()
        plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        byte_ids = np.full(256, sp.unk_id(), np.int32)
        for i in range(n):
            if sp.is_byte(i):
                byte_ids[int(sp.id_to_piece(i)[3:5], 16)] = i
        probe = "ﬁ  Ａ\u00a0² "
        if sp.normalize(probe) != "▁" + probe.replace(" ", "▁"):
            raise ValueError(f"{model_file}: only models that leave all characters but spaces as they are can be compiled")
        weight = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        ids = {sp.id_to_piece(i): i for i in plain}
        merges = None
        if all(float(w).is_integer() for w in weight.values()):
            made = {p: _last_merge(p, weight) for p in ids}
            ids = {p: i for p, i in ids.items() if made[p] is not None}
            merges = {i: (ids[made[p][0]], ids[made[p][1]]) for p, i in ids.items() if made[p]}
        pieces = [(p.replace("▁", " ").encode(), i, weight[p]) for p, i in ids.items()]
        return cls(pieces, byte_ids, 10.0 + max(weight.values()), merges)

    def _arcs_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = self._slot(keys)
        ids = self.ids[slot]
        while True:
            other = np.flatnonzero((ids >= 0) & (self.keys[slot] != keys))
            if not len(other):
                return ids, self.weights[slot]
            slot[other] = (slot[other] + 1) % _SLOTS
            ids[other] = self.ids[slot[other]]

    def _borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece of ``left`` beside that of ``right``.

        The merges next to the border are undone, the latest first. The pair that
        then meets there must not be one that merges sooner than what was undone;
        of equal ranks the one further left merges first.
        """
        holds, live = np.ones(len(left), bool), np.arange(len(left))
        undone, on_right = np.full(len(left), np.inf, np.float32), np.zeros(len(left), bool)
        while len(live):
            ids, rank = self._arcs_of(self.hash[left] * self.power[self.sizes[right]] + self.hash[right])
            crossed = (ids >= 0) & ((rank < undone) | (on_right & (rank == undone)))
            holds[live[crossed]] = False
            on_right = self.rank[right] >= self.rank[left]
            undone = np.maximum(self.rank[left], self.rank[right])
            more = np.flatnonzero(~crossed & (undone >= 0))
            live, on_right, undone, left, right = live[more], on_right[more], undone[more], left[more], right[more]
            left, right = np.where(on_right, left, self.parts[left, 1]), np.where(on_right, self.parts[right, 0], right)
        return holds

    def _border_holds(self, left: int, right: int) -> bool:
        found = self.known.get((left, right))
        if found is None:
            if len(self.known) >= KNOWN_BORDERS:
                self.known.clear()
            found = self.known[left, right] = bool(self._borders_hold(np.array([left]), np.array([right]))[0])
        return found

    def _long_path(self, segment: bytes) -> list[int]:
        best, back = [0.0], [(0, 0)]
        for j in range(1, len(segment) + 1):
            least, arc = best[j - 1] + self.fallback, (j - 1, int(self.byte_ids[segment[j - 1]]))
            for size in self.lengths:
                if size > j:
                    break
                found = self.arcs.get(segment[j - size:j])
                if not found:
                    continue
                if self.merges:
                    if j == size or self._border_holds(back[j - size][1], found[0]):
                        least, arc = best[j - size], (j - size, found[0])
                        break
                elif best[j - size] + found[1] <= least:
                    least, arc = best[j - size] + found[1], (j - size, found[0])
            best.append(least)
            back.append(arc)
        out, j = [], len(segment)
        while j:
            j, piece = back[j]
            out.append(piece)
        return out[::-1]

    def _short_paths(self, data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of segments of one to ``LONG_SEGMENT`` bytes, sorted by falling size: a padded table and its row lengths."""
        n, width = len(first), int(sizes[0])
        prefix = np.zeros((width + 1, n), np.uint64)
        best = np.zeros((width + 1, n), np.float32)
        arc, piece = np.zeros((width + 1, n), np.int8), np.zeros((width + 1, n), np.int32)
        for j in range(1, width + 1):
            m = int(np.searchsorted(-sizes, -j, side="right"))
            byte = data[first[:m] + j - 1]
            prefix[j, :m] = prefix[j - 1, :m] * np.uint64(_P) + byte + np.uint64(1)
            best[j, :m], arc[j, :m], piece[j, :m] = best[j - 1, :m] + self.fallback, 1, self.byte_ids[byte]
            live = np.arange(m)
            for size in self.lengths:
                if size > j or not len(live):
                    break
                ids, weights = self._arcs_of(prefix[j, live] - prefix[j - size, live] * self.power[size])
                on = np.flatnonzero(ids >= 0)
                if self.merges:
                    # Only one piece can end here, so the words that have found theirs are done.
                    if size < j:
                        on = on[self._borders_hold(piece[j - size, live[on]], ids[on])]
                    total = best[j - size, live[on]]
                else:
                    total = best[j - size, live[on]] + weights[on]
                    better = total <= best[j, live[on]]
                    on, total = on[better], total[better]
                at = live[on]
                best[j, at], arc[j, at], piece[j, at] = total, size, ids[on]
                if self.merges:
                    live = np.delete(live, on)
        out, count, at, live = np.zeros((n, width), np.int32), np.zeros(n, np.int64), sizes.copy(), np.arange(n)
        while len(live):
            j = at[live]
            out[live, width - 1 - count[live]] = piece[j, live]
            count[live] += 1
            at[live] = j - arc[j, live]
            live = live[at[live] > 0]
        return out, count

    def encode_block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the rows of ``data``, end to end, and the offsets of each row's.

        Rows start with the space that the normaliser puts before every text.
        """
        space = data == 32
        starts = space & ~np.concatenate([[False], space[:-1]])
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        first = np.flatnonzero(starts)
        if not len(first):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        last = np.append(first[1:], len(data))
        hashes = wordhash.word_hashes(data, first, last)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (last - first)[one]
        order = np.argsort(-sizes, kind="stable")
        n_long = int((sizes > LONG_SEGMENT).sum())
        counts, parts = np.zeros(len(one), np.int64), []
        for k in order[:n_long]:
            path = self._long_path(data[first[one[k]]:last[one[k]]].tobytes())
            counts[k] = len(path)
            parts.append(np.array(path, np.int32))
        short = order[n_long:]
        for lo in range(0, len(short), 20_000):
            own = short[lo:lo + 20_000]
            table, count = self._short_paths(data, first[one[own]], sizes[own])
            counts[own] = count
            parts.append(table[np.arange(table.shape[1]) >= (table.shape[1] - count)[:, None]])
        pieces = np.concatenate(parts)
        begin = np.zeros(len(one), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        each = counts[which]
        ends = np.cumsum(each)
        ids = pieces[np.repeat(begin[which] - (ends - each), each) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(first, bounds)]

    def decode_block(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of pieces, the leading spaces of texts included."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.text[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts: ids, their offsets by text, and whether each text decodes to itself."""
        data, offsets = wordhash.text_bytes(texts)
        for a, b in wordhash.blocks(offsets):
            part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            filled = np.flatnonzero(np.diff(bounds) > 0)
            part = np.insert(part, bounds[filled], 32)
            bounds = bounds + np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
            ids, cuts = self.encode_block(part, bounds)
            back = self.decode_block(ids)
            if len(back) == len(part):
                wrong = np.concatenate([[0], np.cumsum(back != part)])
                exact = wrong[bounds[1:]] == wrong[bounds[:-1]]
            else:
                exact = np.array([np.array_equal(self.decode_block(ids[cuts[k]:cuts[k + 1]]), part[bounds[k]:bounds[k + 1]]) for k in range(b - a)])
            yield ids, cuts, exact

    def decode(self, ids: list[int]) -> str:
        return self.decode_block(np.array(ids, np.int64)).tobytes().decode(errors="replace")[1:]


def _encode(transducer: PieceTransducer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, cuts, exact in transducer.encode(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(row, len(exact)), pa.array(np.diff(cuts)), lists, pa.array(exact)],
                                      names=["id", "n_pieces", "pieces", "decodes"])
                row += len(exact)
    return run


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_pieces, pieces, decodes``.

    ``decodes`` tells whether the pieces give back the exact text. Null and empty
    texts have no pieces. Repeated rows each get a row; other columns are ignored.
    The pieces are those of the model's own encoder, but for the character that
    the model puts in place of spaces: where a text has it, it is kept as bytes, so
    that the text decodes.
    The model is read once, where the job is planned.
    """
    transducer = PieceTransducer.load(model_file or default_model())
    rows = docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
    return (rows.mapInArrow(_encode(transducer), "id long, n_pieces long, pieces array<int>, decodes boolean")
            .withColumnRenamed("id", id_col))


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """Every document as the piece ids that a model trains on."""
    return encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
