"""Toxic documents by compression distance.

Windows slide over the whole text: each word is covered by overlapping pieces of seven bytes, with a blank where the
word begins or ends, and every two neighbouring words make a window together, all in lower case. Characters of scripts written
without blanks count as words. There are two zstandard dictionaries, one of windows typical of toxic texts, one of
ordinary ones. A window that compresses to a shorter frame with the toxic dictionary, and to no more than a
calibrated length, is a hit; a document's hits and their share of its words give its score.

Windows are far shorter than zstandard's usual input, where a match saves as much
as its header costs. So each byte is written as a fixed three-byte code first,
which makes every matched byte count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.storage import table

SAMPLE_ROWS = 4000  # labelled documents of each class that the model is fitted on
TYPICAL = 25.0  # least log-likelihood ratio statistic of a window typical of toxic texts
ORDINARY_PIECES = 4000  # most frequent ordinary pieces in the ordinary dictionary
PIECE, STEP = 7, 4  # bytes of a piece, and from one piece of a word to the next
MEMORY = 1 << 21  # places for windows whose compressed lengths a task remembers

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_CODE = np.random.default_rng(11).integers(0, 256, (256, 3), dtype=np.uint8)
_PARAMETERS = {"strategy": zstandard.STRATEGY_BTLAZY2, "min_match": 6, "window_log": 20, "hash_log": 17, "chain_log": 17,
               "search_log": 5, "target_length": 32, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0,
               "format": zstandard.FORMAT_ZSTD1_MAGICLESS}


class Windows:
    """The windows of a batch of texts: hashes (``pieces`` and ``pairs``) and the text of each word. ``heads`` names the first
    piece of each word, ``first`` the first word of each pair."""

    def __init__(self, column: pa.Array):
        data, offsets = arrays.text_bytes(column)
        self.data = arrays.LOWER[data]
        self.starts, self.ends = self._words(offsets)
        self.document = np.searchsorted(offsets, self.starts, "right") - 1
        size = self.ends - self.starts
        count = 1 + np.maximum(size - PIECE + STEP - 1, 0) // STEP
        self.heads = np.cumsum(count) - count
        self.word = np.repeat(np.arange(len(size)), count)
        self.piece_starts = self.starts[self.word] + STEP * (np.arange(len(self.word)) - self.heads[self.word])
        self.piece_ends = np.minimum(self.piece_starts + PIECE, self.ends[self.word])
        edges = (self.piece_starts == self.starts[self.word]) * 2 + (self.piece_ends == self.ends[self.word])
        self.pieces = arrays.mix(arrays.span_hashes(self.data, self.piece_starts, self.piece_ends) + edges.astype(np.uint64))
        words = arrays.span_hashes(self.data, self.starts, self.ends)
        self.first = np.flatnonzero(self.document[1:] == self.document[:-1])
        self.pairs = arrays.mix(words[self.first] * np.uint64(0x9E3779B97F4A7C15) + words[self.first + 1])

    def _words(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data)
        inside = np.append(_WORD[self.data], False)
        begins = inside[:n] & ~np.append(False, inside[:n])[:n]
        begins[offsets[:-1][offsets[:-1] < n]] = True
        wide = self.data >= 0xE0  # first bytes of characters of three bytes or more
        if wide.any():
            lead = (self.data & 0xC0) != 0x80
            before = np.maximum.accumulate(np.where(lead, np.arange(n), 0))
            begins |= wide
            begins[1:] |= lead[1:] & wide[before[:-1]]
        starts = np.flatnonzero(begins & inside[:n])
        stops = np.flatnonzero(begins | ~inside[:n])
        ends = np.append(stops, n)[np.searchsorted(stops, starts, "right")]
        return starts, ends

    def piece_texts(self, at: np.ndarray) -> list[bytes]:
        """Pieces as they are compressed."""
        raw, word = self.data.tobytes(), self.word[at]
        spans = zip(self.piece_starts[at].tolist(), self.piece_ends[at].tolist(), self.starts[word].tolist(), self.ends[word].tolist())
        return [b" " * (a == start) + raw[a:b] + b" " * (b == end) for a, b, start, end in spans]

    def pair_texts(self, at: np.ndarray) -> list[bytes]:
        """Pairs as they are compressed."""
        raw, word = self.data.tobytes(), self.first[at]
        spans = zip(self.starts[word].tolist(), self.ends[word].tolist(), self.starts[word + 1].tolist(), self.ends[word + 1].tolist())
        return [b" " + raw[a:b] + b" " + raw[c:d] + b" " for a, b, c, d in spans]


def _encoded(window: bytes) -> bytes:
    return _CODE[np.frombuffer(window, np.uint8)].tobytes()


@dataclass(unsafe_hash=True)
class ToxicityModel:
    """Both dictionaries, the calibrated window thresholds and the weights of a
    document's features."""

    toxic: bytes
    ordinary: bytes
    reach: int = 0  # longest frame of an entry of the toxic dictionary
    longest: int = 0
    least_gain: int = 1
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0)

    def compressors(self) -> list:
        made = []
        for content in (self.toxic, self.ordinary):
            parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
            if words:
                words.precompute_compress(compression_params=parameters)
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=parameters).compress)
        return made

    def score(self, hits: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(hits, words) @ np.array(self.weights)))


class Scorer:
    """Scores batches of texts. The compressed lengths of windows are remembered in a table with one place for each hash."""

    def __init__(self, model: ToxicityModel):
        self.model, self.compressors = model, model.compressors()
        self.known, self.lengths = np.zeros(MEMORY, np.uint64), np.zeros((MEMORY, 2), np.int32)

    def _lengths(self, names: np.ndarray, texts: Callable[[np.ndarray], list[bytes]]) -> np.ndarray:
        """Compressed lengths of windows with the toxic and the ordinary dictionary."""
        place = (names % np.uint64(MEMORY)).astype(np.int64)
        found = self.lengths[place]
        missing = np.flatnonzero(self.known[place] != names)
        fresh, sample, index = np.unique(names[missing], return_index=True, return_inverse=True)
        if len(fresh):
            codes = map(_encoded, texts(missing[sample]))
            by_toxic, by_ordinary = self.compressors
            lengths = np.array([(len(by_toxic(x)), len(by_ordinary(x))) for x in codes], np.int32)
            found[missing] = lengths[index]
            self.known[place[missing[sample]]], self.lengths[place[missing[sample]]] = fresh, lengths
        return found

    def measure(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts and lengths of the windows that may be hits, and the number of words of each text. A pair of words can only
        match the toxic dictionary if both words begin as something in it."""
        windows = Windows(column)
        pieces = self._lengths(windows.pieces, windows.piece_texts)
        near = pieces[windows.heads, 0] <= self.model.reach
        both = np.flatnonzero(near[windows.first] & near[windows.first + 1])
        pairs = self._lengths(windows.pairs[both], lambda at: windows.pair_texts(both[at]))
        document, lengths = np.concatenate([windows.document[windows.word], windows.document[windows.first[both]]]), np.concatenate([pieces, pairs])
        able = (lengths[:, 0] <= self.model.reach) & (lengths[:, 1] > lengths[:, 0])
        return document[able], lengths[able], np.bincount(windows.document, minlength=len(column))

    def __call__(self, column: pa.Array) -> np.ndarray:
        document, lengths, words = self.measure(column)
        hit = (lengths[:, 0] <= self.model.longest) & (lengths[:, 1] - lengths[:, 0] >= self.model.least_gain)
        return self.model.score(np.bincount(document, hit, len(column)), words)


@lru_cache(maxsize=1)
def scorer_of(model: ToxicityModel) -> Scorer:
    """A Python worker keeps the scorer, with the lengths it remembers, for its next tasks."""
    return Scorer(model)


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.sqrt(hits / (words + 20))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic weights by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - 0.01 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), gradient)
    return w


def _windows(text: str) -> Windows:
    return Windows(pa.array([text], pa.large_string()))


def _among(names: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which names are among the wanted ones, which are sorted."""
    return wanted[np.minimum(np.searchsorted(wanted, names), len(wanted) - 1)] == names if len(wanted) else np.zeros(len(names), bool)


def _pairs_with(windows: Windows, typical: np.ndarray) -> np.ndarray:
    """Pairs that add nothing, as one of their words holds a typical piece."""
    words = np.zeros(len(windows.starts), bool)
    words[windows.word[_among(windows.pieces, typical)]] = True
    return np.unique(windows.pairs[words[windows.first] | words[windows.first + 1]])


def _distinct(texts: Iterable[str]) -> Iterator[str]:
    """Texts without near copies of earlier ones: those share the smallest hash of their runs of five words, by one of three orders."""
    seen: set[tuple[int, int]] = set()
    for text in texts:
        windows = _windows(text)
        words = arrays.span_hashes(windows.data, windows.starts, windows.ends)
        runs = words[:max(len(words) - 4, 1)].copy()
        for i in range(1, 5 if len(words) > 4 else 0):
            runs = arrays.mix(runs * np.uint64(31) + words[i:len(words) - 4 + i])
        keys = {(i, int(arrays.mix(runs + np.uint64(i)).min(initial=2**64 - 1))) for i in range(3)}
        if not keys & seen:
            yield text
        seen |= keys


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names over all parts, and how many parts hold each."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)


def _examples(texts: list[str], wanted: np.ndarray) -> list[bytes]:
    """The windows of the given hashes as text."""
    found: dict[int, bytes] = {}
    for text in texts:
        windows = _windows(text)
        for names, as_text in ((windows.pieces, windows.piece_texts), (windows.pairs, windows.pair_texts)):
            own, at = np.unique(names, return_index=True)
            at = at[_among(own, np.sort(wanted))]
            at = at[[name not in found for name in names[at].tolist()]] if len(at) else at
            found.update(zip(names[at].tolist(), as_text(at)))
        if len(found) == len(wanted):
            break
    return [found[name] for name in wanted.tolist()]


def fit_toxicity(texts: list[str], labels: list[int], toxic_share: float) -> ToxicityModel:
    """Build both dictionaries and calibrate the thresholds on labelled texts, of
    which ``toxic_share`` are toxic in the corpus at large."""
    label_of = {text: label for text, label in zip(texts, labels) if text}
    texts = list(_distinct(label_of))
    y = np.array([label_of[text] for text in texts], np.int64)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(b"", b"", weights=(4.0 if y.any() else -4.0, 0.0, 0.0))

    # in how many texts of each class do windows occur, if several toxic texts hold them?
    by_class = [[texts[i] for i in np.flatnonzero(y == c)] for c in (0, 1)]
    names, in_toxic = _counted([np.unique(np.concatenate([w.pieces, w.pairs])) for w in map(_windows, by_class[1])])
    names, in_toxic = names[in_toxic >= 3], in_toxic[in_toxic >= 3]
    shared, pieces = [], []
    for windows in map(_windows, by_class[0]):
        own = np.unique(windows.pieces)
        pieces.append(own)
        shared += [own[_among(own, names)], np.unique(windows.pairs[_among(windows.pairs, names)])]
    seen, count = _counted(shared)
    in_ordinary = np.zeros(len(names), np.int64)
    in_ordinary[np.searchsorted(names, seen)] = count
    in_all = in_toxic + in_ordinary
    expected = in_all * y.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        statistic = 2 * (in_toxic * np.log(in_toxic / expected)
                         + np.where(in_ordinary > 0, in_ordinary * np.log(in_ordinary / (in_all - expected)), 0))
    typical = (statistic > TYPICAL) & (in_toxic / y.sum() > 4 * in_ordinary / (1 - y).sum())
    chosen = names[typical][np.argsort(statistic[typical])]
    chosen = chosen[~np.isin(chosen, np.concatenate([_pairs_with(w, np.sort(chosen)) for w in map(_windows, by_class[1])]))]
    if not len(chosen):
        return ToxicityModel(b"", b"")
    plain, count = _counted(pieces)
    count, plain = count[~np.isin(plain, chosen)], plain[~np.isin(plain, chosen)]
    plain = plain[np.argsort(count, kind="stable")][-ORDINARY_PIECES:]
    entries = [_encoded(x) for x in _examples(by_class[1], chosen)]
    model = ToxicityModel(b"".join(entries), b"".join(map(_encoded, _examples(by_class[0], plain))))
    by_toxic, _ = model.compressors()
    frames = np.unique([len(by_toxic(x)) for x in entries])
    model.reach = int(frames.max())

    scorer = Scorer(model)
    measured = [scorer.measure(pa.array([text], pa.large_string())) for text in texts]
    document = np.concatenate([d + i for i, (d, _, _) in enumerate(measured)])
    lengths = np.concatenate([x for _, x, _ in measured])
    n_words = np.concatenate([n for _, _, n in measured])
    weight = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    best = np.inf
    for longest in frames:
        for gain in (1, 3, 6):
            hit = (lengths[:, 0] <= longest) & (lengths[:, 1] - lengths[:, 0] >= gain)
            x = _features(np.bincount(document, hit, len(y)), n_words)
            w = _logistic(x, y, weight)
            loss = np.sum(weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)))
            if loss < best - 1e-9:
                best, model.longest, model.least_gain, model.weights = loss, int(longest), gain, tuple(w.tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of every whole text; NULL counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_of = scorer_of(model)
        for batch in arrays.byte_slices(batches, "_text"):
            score = score_of(batch.column("_text"))
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], [*names_out])

    kept = [name for name in docs.columns if name != "toxicity"]
    names_out = [*kept, "toxicity"]
    source = docs.select(*[F.col(f"`{name}`") for name in kept], F.col("text").cast("string").alias("_text"))
    schema = source.drop("_text").schema.add("toxicity", "double")
    return source.mapInArrow(run, schema)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents of each class, chosen by a hash
    of their ids. ``labels`` has ``doc_id`` and ``toxic``; rows where either is NULL are
    ignored. The sampled ids and texts are the only rows that reach the driver."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    draw = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for y in (0, 1)]
    sample = F.broadcast(draw[0].union(draw[1]))  # at most 2 * rows ids
    picked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").orderBy("doc_id", "toxic").collect()
    return fit_toxicity([row.text for row in picked], [row.toxic for row in picked], share)


def held_out_rows() -> F.Column:
    """Rows kept from training: one in five, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = table(spark, sf_dir, "documents")
    model = train_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out_rows()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out_rows().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
