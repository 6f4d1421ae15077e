"""Language identification by a byte convolutional network, trained and run in numpy.

Filters of several widths slide over the bytes of fixed-length windows; each
window keeps every filter's maximum, and a softmax layer turns those into
languages. A text is cut into windows from end to end and takes the mean of
their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm import wordhash

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
#: About so many texts of each language are learnt from, all if it has fewer.
SAMPLE_TEXTS = 1000
WINDOWS_PER_TEXT = 3
UNKNOWN = "und"


class ByteConvNet:
    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, x: np.ndarray, places: bool = False):
        """Each filter's maximum over each window, and where it lies."""
        tops, at = [], []
        for f in self.filters:
            n = x.shape[1] - len(f) + 1
            out = f[0][x[:, :n]]
            for k in range(1, len(f)):
                out += f[k][x[:, k:k + n]]
            if places:
                at.append(out.argmax(axis=1))
            tops.append(out.max(axis=1))
        return np.concatenate(tops, axis=1), at

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self._softmax(np.tanh(self.pooled(x)[0]) @ self.dense + self.bias)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 5) -> None:
        """Adam steps on batches that hold every language about as often."""
        rng = np.random.default_rng(seed)
        own = [np.flatnonzero(y == k) for k in range(len(self.languages))]
        params = [*self.filters, self.dense, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            pick = np.array([rng.choice(own[k]) for k in rng.integers(0, len(own), batch)])
            xs, ys = x[pick], y[pick]
            top, at = self.pooled(xs, places=True)
            hidden = np.tanh(top)
            error = self._softmax(hidden @ self.dense + self.bias)
            error[np.arange(batch), ys] -= 1
            error /= batch
            back = (error @ self.dense.T) * (1 - hidden * hidden)
            grads = []
            for n, f in enumerate(self.filters):
                g, own_back = np.zeros_like(f), back[:, n * FILTERS:(n + 1) * FILTERS]
                for k in range(len(f)):
                    seen = xs[np.arange(batch)[:, None], at[n] + k]
                    np.add.at(g[k], (seen, np.arange(FILTERS)[None, :]), own_back)
                grads.append(g)
            grads += [hidden.T @ error, error.sum(axis=0)]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled up with spaces, and each window's row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    out = data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else np.zeros((0, WINDOW), np.uint8)
    out[at >= offsets[1:][row][:, None]] = 32
    return out, row


def _sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, sample_texts: int) -> tuple[np.ndarray, list[str]]:
    """Windows from all over the sampled texts, and their languages.

    Each language has its own share of texts to take, so rare ones are learnt too.
    Repeated rows count once.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).withColumn("lang", F.col(lang_col))
    shares = known.groupBy("lang").agg((F.lit(float(sample_texts)) / F.count("*")).alias("share"))
    picked = (known.select("lang", F.col(text_col).alias("text"), F.xxhash64(id_col, text_col, F.lit(3)).alias("h"))
              .join(F.broadcast(shares), "lang").filter(F.pmod("h", F.lit(1 << 40)) < F.col("share") * (1 << 40))
              .select("lang", "h", *[F.substring("text", F.pmod(F.xxhash64("h", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1, F.lit(WINDOW))
                                     .alias(f"w{k}") for k in range(WINDOWS_PER_TEXT)])
              .dropDuplicates(["h", "lang"]).orderBy("h", "lang").toPandas())
    texts = [t for k in range(WINDOWS_PER_TEXT) for t in picked[f"w{k}"]]
    rows = [t.encode()[:WINDOW].ljust(WINDOW) for t in texts]
    return wordhash.LOWER[np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WINDOW)], list(picked["lang"]) * WINDOWS_PER_TEXT


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_texts: int = SAMPLE_TEXTS) -> ByteConvNet | None:
    """A network fitted on windows of about ``sample_texts`` texts of each language at most; None if there are none."""
    x, langs = _sample(docs, id_col, text_col, lang_col, sample_texts)
    if not langs:
        return None
    names = sorted(set(langs))
    net = ByteConvNet(names)
    if len(names) > 1:
        # Each language is seen as often however many there are.
        net.fit(x, np.array([names.index(v) for v in langs]), steps=max(500, 125 * len(names)))
    return net


def _predict(net: ByteConvNet | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_pylist()
            data, offsets = wordhash.text_bytes(text)
            langs, scores = [], []
            for a, b in wordhash.blocks(offsets, 1 << 17):
                part = wordhash.LOWER[data[offsets[a]:offsets[b]]]
                total = np.zeros((b - a, len(net.languages) if net else 1))
                if net:
                    for lo in range(0, len(part), 1 << 17):
                        hi = min(len(part), lo + (1 << 17))
                        x, row = windows(part[lo:hi], np.clip(offsets[a:b + 1] - offsets[a], lo, hi) - lo)
                        np.add.at(total, row, net.probabilities(x))
                share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                for k in range(b - a):
                    known = letters[a + k] and net is not None
                    langs.append(net.languages[int(share[k].argmax())] if known else UNKNOWN)
                    scores.append(float(min(share[k].max(), 1.0)) if known else 0.0)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  names=["id", "held_out", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, net: ByteConvNet | None, id_col: str = "doc_id", text_col: str = "text",
                       held_out: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id_col, held_out, lang_pred, score``.

    Texts that are null or have no letter get ``und`` with score 0, as do all if
    there is no network. Repeated rows each get a row; other columns are ignored.
    """
    flag = F.lit(False) if held_out is None else held_out
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(flag, F.lit(False)).alias("held_out"))
    return (rows.mapInArrow(_predict(net), "id long, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is kept out of training to measure accuracy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, train(docs.filter(~held_out)), held_out=held_out)
