"""Token ids of whole texts from a public tokenizer's vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_PIECES = 1 << 18
# Characters of text encoded at a time, whatever the number of texts.
_PORTION = 1 << 22
# Latin letters up to U+027F: all characters there from U+00C0 on but the signs for times and divided by.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9][\x80-\xBF])+")
# How byte-level vocabularies write a byte: as its Latin-1 character if that is visible, else from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = dict(zip((b for b in range(256) if b not in _VISIBLE), range(0x100, 0x200)))
_BLANK = chr(_WRITTEN[0x20])

# Kinds of bytes; what is none of the first four may be a letter, a mark, white space or part of one.
_LETTER, _SIGN, _APOSTROPHE, _WHITE, _OTHER = 1, 2, 4, 8, 16
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[0x21:0x7F] = _SIGN
_KINDS[0x41:0x5B] = _KINDS[0x61:0x7B] = _LETTER
_KINDS[0x27] = _APOSTROPHE
_KINDS[[*range(0x09, 0x0E), 0x20]] = _WHITE
_KINDS[0xC3:0xCA] = _LETTER
_WHITE_LEADS = np.array([0x80, 0x81, 0x9A, 0xC2], np.uint8)


def certain_cuts(data: np.ndarray) -> np.ndarray:
    """Whether the usual pattern of byte-level tokenizers cuts UTF-8 text in front of a byte, whatever else it holds.

    Pieces between such cuts have the same ids wherever they stand: none ends
    in white space that the pattern would split by what follows it.
    """
    last = np.append(np.uint8(0), data)[:-1]
    at = _KINDS[data]
    accented = np.flatnonzero((last >= 0xC3) & (last < 0xCA))
    at[accented] = _LETTER
    signs = accented[(last[accented] == 0xC3) & ((data[accented] == 0x97) | (data[accented] == 0xB7))]
    at[signs] = at[signs - 1] = _OTHER
    # Ends of characters that are no white space: the last two bytes of any beyond ASCII start with one of these four.
    dark = ((at & (_LETTER | _SIGN | _APOSTROPHE)) != 0) | (data >= 0x80) & ~np.isin(last, _WHITE_LEADS)
    before = np.append(np.uint8(_OTHER), at)[:-1]
    dark_before, dark_earlier = (np.append(np.zeros(n, bool), dark)[:len(data)] for n in (1, 2))
    return ((at == _WHITE) & dark_before
            | (before == _LETTER) & ((at & (_SIGN | _APOSTROPHE)) != 0)
            | (at == _LETTER) & ((before == _SIGN) | (before == _WHITE) & (last != 0x20) & dark_earlier))


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TextEncoder:
    """Encodes texts with the tokenizers library, remembering recurring pieces.

    For a byte-level tokenizer with the usual pattern, texts are cut into words
    and signs where it always cuts, and each distinct piece is encoded once and
    then looked up.  Texts that hold a special token, and all texts for another
    kind of tokenizer, go through whole.

    Memory stays bounded however many texts come at once: they are cut and
    encoded in portions, and of the pieces seen, those not met again while
    as many new ones came are forgotten.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        cut = rules["pre_tokenizer"] or {}
        self.special = [t["content"] for t in rules["added_tokens"]]
        self.by_piece = (cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space")
                         and not rules["normalizer"] and rules["model"].get("dropout") is None
                         and all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]))
                                 for t in rules["added_tokens"]))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The ids of each piece; the model takes plain words as they are, without looking for cuts."""
        others = [piece for piece in pieces if not _WORD.fullmatch(piece)]
        found = dict(zip(others, self._encode([piece.decode() for piece in others])))
        tokenize = self.tokenizer.model.tokenize
        for piece in pieces:
            written = piece.decode("latin-1")
            written = written.replace(" ", _BLANK) if piece.isascii() else written.translate(_WRITTEN)
            yield found.get(piece) or array("I", [t.id for t in tokenize(written)]).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        return self._in_portions(texts, self._encode, self._by_piece)

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """How many ids each text has, without putting them in a row."""
        return self._in_portions(texts, lambda whole: [len(ids) // 4 for ids in self._encode(whole)], self._count_by_piece)

    def _in_portions(self, texts: Iterable[str | None], of_whole: Callable, of_cut: Callable) -> Iterator:
        portion, size = [], 0
        for text in texts:
            portion.append(text or "")
            size += len(portion[-1])
            if size >= _PORTION:
                yield from self._portion(portion, of_whole, of_cut)
                portion, size = [], 0
        yield from self._portion(portion, of_whole, of_cut)

    def _portion(self, texts: list[str], of_whole: Callable, of_cut: Callable) -> list:
        whole = [not self.by_piece or any(s in text for s in self.special) for text in texts]
        given = iter(of_whole([text for text, w in zip(texts, whole) if w]))
        cut = iter(of_cut([text.encode() for text, w in zip(texts, whole) if not w]))
        return [next(given if w else cut) for w in whole]

    def _cut(self, texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of the distinct pieces, which of these each piece is, and where the texts begin and end among the pieces."""
        data = b"".join(texts)
        if not data:
            return [], np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        ends = np.cumsum([len(text) for text in texts])
        cuts = np.append(certain_cuts(np.frombuffer(data, np.uint8)), True)
        cuts[0] = cuts[ends] = True
        bounds = np.flatnonzero(cuts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        ids = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        return ids, pieces.indices.to_numpy(), np.searchsorted(bounds, np.append(0, ends))

    def _count_by_piece(self, texts: list[bytes]) -> list[int]:
        ids, held, stops = self._cut(texts)
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        return np.diff(np.append(0, np.cumsum(sizes[held]))[stops]).tolist()

    def _by_piece(self, texts: list[bytes]) -> list[bytes]:
        ids, held, stops = self._cut(texts)
        if not ids:
            return texts
        # The ids of all pieces in a row, taken from those of the distinct ones.
        sizes = np.array([len(x) // 4 for x in ids])
        firsts = np.cumsum(sizes) - sizes
        counts = sizes[held]
        after = np.cumsum(counts)
        steps = np.repeat(firsts[held] - after + counts, counts) + np.arange(after[-1])
        row = np.frombuffer(b"".join(ids), np.uint32)[steps].tobytes()
        stops = 4 * np.append(0, after)[stops]
        return [row[a:b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > _MAX_PIECES:
            self.older, self.known, new = self.known, {}, pieces
        again = [piece for piece in new if piece in self.older]
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        unseen = [piece for piece in new if piece not in self.known] if again else new
        self.known.update(zip(unseen, self._encode_pieces(unseen)))
        return list(map(self.known.__getitem__, pieces))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and vocabulary."""
    return TextEncoder(path)
