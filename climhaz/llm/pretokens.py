"""Byte-level BPE ids of whole batches of texts.

Byte-level BPE first splits a text into pre-tokens and then encodes each alone,
so equal pre-tokens have equal ids. The split runs over a batch's bytes in NumPy,
and the tokenizer sees each distinct pre-token once. Texts that hold an added token, such
as an end mark, are encoded whole, as are those with characters of other scripts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from climhaz.llm import arrays

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

MEMORY = 1_500_000  # distinct pre-tokens that one task remembers

_SLOTS = np.uint64(2**22 - 1)  # of the hash table, less one

_LETTER, _DIGIT, _SPACE, _OTHER = 0, 1, 2, 3
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = _LETTER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[arrays.SPACES] = _SPACE


def plain_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts whose characters are all ASCII or Latin letters (U+00C0 to U+024F
    without the signs for times and division): their kinds follow from bytes."""
    lead = data >= 0xC0
    after = np.append(data[1:], 0)
    odd = (data >= 0xCA) | (data == 0xC2) | ((data == 0xC9) & (after > 0x8F)) | ((data == 0xC3) & ((after == 0x97) | (after == 0xB7)))
    count = np.concatenate([[0], np.cumsum(odd & lead)])
    return count[offsets[1:]] == count[offsets[:-1]]


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the pre-tokens of plain texts: a contraction ending; or a run
    of letters, digits or other signs with one leading blank; or white space."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = _KIND[data]
    begins = np.ones(n, bool)
    begins[1:] = kind[1:] != kind[:-1]
    edges = offsets[offsets < n]
    begins[edges] = True
    last_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~_marked(n, edges)[1:])
    begins[last_space] = True
    begins[last_space[data[last_space] == 0x20] + 1] = False
    quote = np.flatnonzero((data == ord("'")) & begins)
    if len(quote):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        stop = offsets[np.searchsorted(offsets, quote, "right")]
        one, two = padded[quote + 1], padded[quote + 2]
        length = np.where(np.isin(one, list(b"stmd")), 1, 0)
        length[((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))] = 2
        length[(one == ord("l")) & (two == ord("l"))] = 2
        fits = (length > 0) & (quote + length < stop)
        quote, length = quote[fits], length[fits]
        begins[quote + 1] = False
        ahead = quote + length + 1
        inside = ahead < n
        ahead = ahead[inside]
        begins[ahead] |= kind[ahead] == _LETTER
    return np.flatnonzero(begins)


def _marked(n: int, at: np.ndarray) -> np.ndarray:
    mask = np.zeros(n, bool)
    mask[at] = True
    return mask


class PretokenEncoder:
    """Encodes batches of texts with a byte-level BPE tokenizer given as JSON."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values() if token.content]
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._id_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self._names = np.zeros(int(_SLOTS) + 1, np.uint64)
        self._place = np.zeros(int(_SLOTS) + 1, np.int32)
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _with_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Numbers of the texts in which an added token begins."""
        raw, found = data.tobytes(), []
        for token in self._added:
            at = raw.find(token)
            while at >= 0:
                found.append(int(np.searchsorted(offsets, at, "right")) - 1)
                at = raw.find(token, max(at + 1, int(offsets[found[-1] + 1]) - len(token) + 1))
        return np.array(found, np.int64)

    def _encode(self, texts: list[str], whole: bool = False) -> list[list[int]]:
        """Ids of pre-tokens, or of ``whole`` texts, where added tokens keep their own ids."""
        self._tokenizer.encode_special_tokens = not whole
        return [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pretokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pre-tokens and their numbers. They are encoded many at a
        time: a line break keeps one without a leading blank apart from the one before,
        and the ids' byte lengths tell where each ends."""
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        alone = _KIND[data[ends - 1]] == _SPACE
        apart = (data[starts] != 0x20) & ~alone
        parts = [b"\n" + x if cut else x for x, cut, single in zip(pieces, apart, alone) if not single]
        joined = self._encode([b"".join(parts[i:i + 200]).decode("utf-8") for i in range(0, len(parts), 200)])
        flat = np.fromiter(chain.from_iterable(joined), np.uint32)
        sizes = (ends - starts + apart)[~alone]
        last = np.cumsum(sizes)
        id_ends = np.cumsum(self._id_bytes[flat])
        stop = np.searchsorted(id_ends, last) + 1
        first = np.append(0, stop[:-1]) + apart[~alone]
        lengths, at = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        lengths[~alone], at[~alone] = stop - first, first
        blanks = self._encode([x.decode("utf-8") for x, single in zip(pieces, alone) if single])
        lengths[alone] = [len(x) for x in blanks]
        at[alone] = len(flat) + np.cumsum([0, *map(len, blanks)])[:-1]
        flat = np.append(flat, np.fromiter(chain.from_iterable(blanks), np.uint32))
        return flat[spread(at, lengths)], lengths

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Where the ids of each hashed pre-token are kept, or -1: a lookup in a hash
        table with linear probing, for all pre-tokens at once."""
        place, left, slot = np.full(len(hashes), -1), np.arange(len(hashes)), hashes & _SLOTS
        while len(left):
            found = self._names[slot]
            hit = found == hashes[left]
            place[left[hit]] = self._place[slot[hit]]
            more = ~hit & (found != 0)
            left, slot = left[more], (slot[more] + np.uint64(1)) & _SLOTS
        return place

    def _insert(self, hashes: np.ndarray, place: np.ndarray) -> None:
        slot = hashes & _SLOTS
        while len(hashes):
            free = self._names[slot] == 0
            self._names[slot[free]] = hashes[free]
            done = free & (self._names[slot] == hashes)
            self._place[slot[done]] = place[done]
            hashes, place, slot = hashes[~done], place[~done], (slot[~done] + np.uint64(1)) & _SLOTS

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each pre-token are kept; new ones are encoded first."""
        if len(self._bounds) > MEMORY:
            self._forget()
        hashes = arrays.span_hashes(data, starts, ends)
        place = self._find(hashes)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            names, sample = np.unique(hashes[missing], return_index=True)
            sample = missing[sample]
            flat, lengths = self._encode_pretokens(data, starts[sample], ends[sample])
            self._insert(names, np.arange(len(names)) + len(self._bounds) - 1)
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, flat])
            place[missing] = self._find(hashes[missing])
        return place

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        data, offsets = arrays.text_bytes(column)
        plain = plain_texts(data, offsets)
        plain[self._with_added_tokens(data, offsets)] = False
        starts = pretoken_starts(data, offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        ends = np.append(starts[1:], len(data))
        if not plain.all():
            keep = plain[owner]
            starts, ends, owner = starts[keep], ends[keep], owner[keep]
        place = self._places(data, starts, ends) if len(starts) else np.zeros(0, np.int64)
        sizes = self._bounds[place + 1] - self._bounds[place]
        counts = np.bincount(owner, sizes, len(column)).astype(np.int64)
        others = np.flatnonzero(~plain)
        encoded = self._encode([column[i].as_py() for i in others.tolist()], whole=True)
        counts[others] = [len(ids) for ids in encoded]
        ids = self._ids[spread(self._bounds[place], sizes)]
        if len(others):
            pieces = np.split(ids, np.cumsum(np.where(plain, counts, 0))[:-1])
            for i, own in zip(others.tolist(), encoded):
                pieces[i] = np.array(own, np.uint32)
            ids = np.concatenate(pieces)
        return ids, counts


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> PretokenEncoder:
    """The encoder of a tokenizer; a Python worker keeps it, with the pre-tokens it remembers, for its next tasks."""
    return PretokenEncoder(tokenizer_json)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)
