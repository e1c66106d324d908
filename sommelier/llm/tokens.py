"""Fast batch encoding with tokenizers that drop white space.

Such a tokenizer treats every stretch between white space on its own, so each
distinct word needs encoding once; texts are then put together from the ids of
their words.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sommelier.llm.textbytes import byte_values, row_ranges, runs

SPACED = byte_values(outside=" \t\n\r", fold_case=False)
#: Words whose ids a worker remembers.
REMEMBERED = 600_000
_PLAIN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[.,;:!?]*)$"


def _together(ids: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The ids of the entries ``which``, end to end; entry ``k`` is ``ids[offsets[k]:offsets[k + 1]]``."""
    lengths = offsets[which + 1] - offsets[which]
    ends = np.r_[0, np.cumsum(lengths)]
    return ids[np.repeat(offsets[which] - ends[:-1], lengths) + np.arange(ends[-1])]


class WordEncoder:
    """Ids of texts by a tokenizer with word-end marks that drops white space."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        # Lower-case letters pass the normaliser and the word pattern unchanged.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        split = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(split)
        self.ends = np.zeros(self.full.get_vocab_size(with_added_tokens=True) + 1, bool)
        for token, number in self.full.get_vocab().items():
            self.ends[number] = token.endswith("</w>")
        self.stems: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the remembered words, and the number of each.
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.flat = np.empty(1 << 20, np.uint32)
        self.offsets = np.zeros(1 << 18, np.int64)

    def _plain(self, stems: list[str]) -> list[bytes]:
        """The ids of words of lower-case letters, which are remembered too."""
        if len(self.stems) > REMEMBERED // 2:
            self.stems = {}
        new = [stem for stem in stems if stem not in self.stems]
        lines = [" ".join(new[k : k + 200]) for k in range(0, len(new), 200)]
        for k, line in enumerate(self.letters.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(line.ids, np.uint32)
            cuts = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
            own, ids = new[200 * k : 200 * k + 200], ids.tobytes()
            if len(cuts) != len(own) + 1:
                raise ValueError("the tokenizer does not mark the end of each word")
            self.stems.update(zip(own, [ids[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        return [self.stems[stem] for stem in stems]

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of ``words`` under the next numbers.

        Letters and the marks behind them are encoded apart, each once; any
        other word is encoded whole.
        """
        parts = pc.extract_regex(words, _PLAIN)
        stems = pc.utf8_lower(pc.struct_field(parts, [0])).dictionary_encode()
        rests = pc.coalesce(pc.struct_field(parts, [1]), words).dictionary_encode()
        others = self.full.encode_batch_fast(rests.dictionary.to_pylist(), add_special_tokens=False)
        found = [*self._plain(stems.dictionary.to_pylist()), b"", *(np.array(e.ids, np.uint32).tobytes() for e in others)]
        offsets = np.r_[0, np.cumsum([len(ids) // 4 for ids in found])]
        none = len(stems.dictionary)
        pairs = np.c_[stems.indices.fill_null(none).to_numpy(), none + 1 + rests.indices.to_numpy()]
        ids = _together(np.frombuffer(b"".join(found), np.uint32), offsets, pairs.ravel())
        count = len(self.hashes)
        used = self.offsets[count]
        while used + len(ids) > len(self.flat):
            self.flat = np.r_[self.flat, np.empty_like(self.flat)]
        while count + len(words) >= len(self.offsets):
            self.offsets = np.r_[self.offsets, np.zeros_like(self.offsets)]
        self.flat[used : used + len(ids)] = ids
        self.offsets[count + 1 : count + len(words) + 1] = used + np.cumsum((offsets[pairs + 1] - offsets[pairs]).sum(axis=1))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remembered number of each word of a piece of text rows, the word's
        first byte, and the word range of each row."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        hashes, starts = runs(data, bounds, SPACED)
        coded = pa.array(hashes).dictionary_encode()
        kinds, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(kinds)
        ranked = kinds[order]
        place = np.searchsorted(self.hashes, ranked)
        new = place == len(self.hashes)
        new[~new] = self.hashes[place[~new]] != ranked[~new]
        if new.any():
            example = np.empty(len(kinds), np.int64)
            example[which] = np.arange(len(which))
            example = example[order[new]]
            sizes = np.add.reduceat(SPACED[data] != 0, starts, dtype=np.int64)[example]
            ends = np.r_[0, np.cumsum(sizes)]
            letters = data[np.repeat(starts[example] - ends[:-1], sizes) + np.arange(ends[-1])]
            self._learn(pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(letters)))
            self.numbers = np.insert(self.numbers, place[new], len(self.hashes) + np.arange(len(sizes)))
            self.hashes = np.insert(self.hashes, place[new], ranked[new])
            place = np.searchsorted(self.hashes, ranked)
        slots = np.empty(len(kinds), np.int64)
        slots[order] = self.numbers[place]
        return slots[which], starts, row_ranges(starts, bounds)

    def lengths(self, slots: np.ndarray) -> np.ndarray:
        """Number of ids of each word."""
        return self.offsets[slots + 1] - self.offsets[slots]

    def rows(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of every row of a piece."""
        slots, _, ranges = self.words(data, bounds)
        ends = np.r_[0, np.cumsum(self.lengths(slots))]
        return np.split(_together(self.flat, self.offsets, slots), ends[ranges[1:-1]])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's own encoder for the tokenizer file at ``path``."""
    return WordEncoder(path)
