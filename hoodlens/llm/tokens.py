"""Token ids of whole texts, encoding each distinct word once.

BPE tokenizers of the two supported kinds never merge across the start of a white-space
run, so the ids of a text are those of its space-separated pieces in order.  Corpora
repeat words far more often than they introduce new ones, so remembering pieces saves
most of the work.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 1
#: Bytes of text that are split into pieces at a time (a longer text is split alone).
SLICE_BYTES = 1 << 23


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to encoding them whole.

    A piece is a word with the single space before it.  Where that split could matter (a
    space that follows other white space) the text is encoded whole.  Up to ``limit``
    pieces are remembered; beyond it, only those of the latest texts.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words after a space; null where the next space may join theirs."""
        at = pc.index_in(words, value_set=self.words)
        unknown = at.is_null()
        new = words.filter(unknown)
        names = new.to_pylist()
        open_end = np.array([not n or n[-1].isspace() for n in names], bool)
        learned = pa.array(self._encoded([" " + n for n in names]), pa.large_binary(), mask=open_end)
        known = pa.concat_arrays([self.ids, learned])
        at = at.fill_null(0).to_numpy().copy()
        at[unknown.to_numpy(zero_copy_only=False)] = np.arange(len(self.ids), len(known))
        found = known.take(pa.array(at))
        if len(known) > self.limit:
            self.words, self.ids = words, found
        else:
            self.words, self.ids = pa.concat_arrays([self.words, new]), known
        return found

    def _slice(self, texts: pa.Array) -> Iterator[bytes]:
        lists = pc.split_pattern(texts, " ")
        begins = np.concatenate(([0], lists.value_lengths().to_numpy().cumsum()))
        words = lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy().copy()
        # A text's first word has no space before it, so each text gets an entry of its own.
        first_words = words.dictionary.take(pa.array(codes[begins[:-1]])).to_pylist()
        first_ids = pa.array(self._encoded(first_words), pa.large_binary(),
                             mask=np.array([w[-1:].isspace() for w in first_words], bool))
        codes[begins[:-1]] = np.arange(len(words.dictionary), len(words.dictionary) + len(texts))
        found = pa.concat_arrays([self._piece_ids(words.dictionary), first_ids])
        # Special tokens are found in the whole text, before any split.
        whole = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        whole = whole | np.logical_or.reduceat(found.is_null().to_numpy(zero_copy_only=False)[codes], begins[:-1])
        ids = found.take(pa.array(codes))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[begins].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for row, odd in enumerate(whole.tolist()):
            yield self._encoded([texts[row].as_py()])[0] if odd else bytes(data[ends[row]:ends[row + 1]])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text, as bytes; none for a null text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes = np.concatenate(([0], pc.binary_length(texts).to_numpy().cumsum()))
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SLICE_BYTES, "right")) - 1)
            yield from self._slice(texts[at:end])
            at = end


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file, so that its pieces outlive a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
