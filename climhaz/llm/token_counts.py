"""Token counts under a unigram vocabulary by dynamic programming over a trie.

The best segmentation of a pre-token is the one with the highest sum of piece scores.
The best score of its first n characters depends on these alone, so pre-tokens that share a
prefix share its scores: they are inserted in a trie whose nodes keep the best
score and its number of tokens. A pre-token's last node holds its count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.llm import arrays
from climhaz.llm.storage import table

NODES = 500_000  # of a trie before a new one is begun
MEMORY = 2_000_000  # pre-tokens whose count a task remembers
UNKNOWN = -30.0  # score of one byte of a character outside the vocabulary
BLANK = "▁"  # stands for the white space before a word


class CountingTrie:
    """A trie of pre-tokens; each node has its prefix's best score and token count."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]

    def count(self, word: str) -> int:
        """Tokens of the best segmentation; the fewest, if several are best."""
        if len(self.best) > NODES:
            self._clear()
        node, path = 0, [0]
        for end, char in enumerate(word, 1):
            child = self.children.get((node, char))
            if child is None:
                child = self.children[node, char] = len(self.best)
                width = len(char.encode())
                score, tokens = self.best[node]
                found = (score + width * UNKNOWN, -tokens - width)
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(word[start:end])
                    if piece is not None:
                        score, tokens = self.best[path[start]]
                        found = max(found, (score + piece, -tokens - 1))
                self.best.append((found[0], -found[1]))
            node = child
            path.append(node)
        return self.best[node][1]


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every whole text. Words are separated by ASCII white
    space; NULL and blank texts have none. ``scores`` holds the vocabulary's pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known, counts = CountingTrie(shared.value), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in arrays.byte_slices(batches, "text"):
            data, offsets = arrays.text_bytes(batch.column("text"))
            starts, ends = arrays.word_spans(data, offsets)
            names, sample, index = np.unique(arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(known) > MEMORY:
                known, counts = known[:0], counts[:0]
            fresh = ~np.isin(names, known)
            raw = data.tobytes()
            words = [BLANK + raw[a:b].decode("utf-8") for a, b in zip(starts[sample[fresh]].tolist(), ends[sample[fresh]].tolist())]
            known = np.concatenate([known, names[fresh]])
            counts = np.concatenate([counts, np.fromiter(map(trie.count, words), np.int64, len(words))])
            order = np.argsort(known)
            known, counts = known[order], counts[order]
            owner, n = np.searchsorted(offsets, starts, "right") - 1, batch.num_rows
            tokens = np.bincount(owner, counts[np.searchsorted(known, names)][index], n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(owner, minlength=n).astype(np.int64)), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def piece_scores(model_file: str | None = None) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's pieces. The files list pieces by
    frequency, so Zipf's law gives them from the ranks. By default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    normal = [i for i in range(len(pieces)) if not (pieces.IsControl(i) or pieces.IsUnknown(i) or pieces.IsByte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(normal) + 1)))
    return {pieces.IdToPiece(i): -math.log(rank) - total for rank, i in enumerate(normal, 1)}


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(table(spark, sf_dir, "documents"), piece_scores())
