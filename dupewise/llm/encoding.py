"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer splits text before it merges bytes, and no split unit reaches over the step from a
visible character to a blank, or from a letter to a sign. So a text can be cut at those steps, and words seen before
need no second encoding. A tokenizer of lower-case words also drops the blanks and splits letters, digits and signs
apart; texts in Latin letters are cut at those places. New words of Latin letters are one split unit each and go straight
to the tokenizer's merges. The ids equal those of encoding the whole text; texts where that can't be told are encoded whole.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

# What a byte of text belongs to. Letters are those below U+0180, and blanks and digits those of ASCII.
_BLANK, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KINDS = np.array([_BLANK if chr(c) in " \t\n\r\f\v" else _LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _SIGN
                   for c in range(128)] + [_OTHER] * 128, np.uint8)
# Steps from one kind to the next that no split unit reaches over, but for an apostrophe before a letter.
_STEPS = np.zeros((5, 8), bool)
_STEPS[1:, _BLANK] = _STEPS[_LETTER, [_DIGIT, _SIGN]] = _STEPS[_DIGIT, [_LETTER, _SIGN]] = _STEPS[_SIGN, [_LETTER, _DIGIT]] = True
# Blanks outside ASCII: they may join a run of blanks that must not be cut.
_WIDE_BLANK = re.compile("[\x85\xa0  -     　]")

# How tokenizers of lower-case words split a text, and the same for the letters and digits below U+0180.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN = {k: "".join(re.escape(chr(c)) for c in range(0x180) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
_LATIN_WORD = re.compile(_WORD_SPLIT.replace(r"\p{L}", _LATIN["L"]).replace(r"\p{N}", _LATIN["N"])
                         .replace(r"\s", r"\x09-\x0d\x20\x85\xa0"))
_BEYOND_LATIN = re.compile("[^\0-\u017f]")
# Words that are one split unit, and the characters by which byte-level tokenizers write bytes that can't be printed.
_ONE_UNIT = re.compile(f" ?[{_LATIN['L']}]+")
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_NAMES = [(chr(b), chr(256 + i)) for i, b in enumerate(_UNPRINTABLE) if b == 32 or b > 127]


def _byte_level_parts(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts in a row, and the number of parts up to the start of each text and the end of the last."""
    _, ends, held = pa.array(texts, pa.large_string()).buffers()
    ends = np.frombuffer(ends, np.int64, len(texts) + 1)
    data = np.frombuffer(held, np.uint8, ends[-1])
    kinds = _KINDS[data]
    before, after = data[:-1], kinds[1:]
    # The second byte of U+00C0 to U+017F ends a letter, other than in the signs for times and divided by.
    after[(before >= 0xC3) & (before <= 0xC5) & (data[1:] & 0xDF != 0x97)] = _LETTER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _STEPS.ravel()[kinds[:-1] << 3 | after] & ((before != ord("'")) | (after != _LETTER))
    cut[ends] = True
    starts = np.flatnonzero(cut)
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), held), np.searchsorted(starts, ends)


def _lower_case_parts(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The same for tokenizers of lower-case words."""
    parts = [_LATIN_WORD.findall(text.lower()) for text in texts]
    return pa.array(chain.from_iterable(parts), pa.large_string()), np.cumsum([0, *map(len, parts)])


def _way_to_cut(spec: dict):
    """The function that cuts texts for this tokenizer into parts encoded alone, and what a text encoded whole holds."""
    split, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer") or {}
    if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not normal):
        return _byte_level_parts, _WIDE_BLANK
    steps, changes = split.get("pretokenizers", []), normal.get("normalizers", [])
    if ([s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": _WORD_SPLIT}
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["use_regex"]
            and not steps[1]["add_prefix_space"] and [c["type"] for c in changes] == ["NFC", "Replace", "Lowercase"]
            and changes[1]["pattern"] == {"Regex": r"\s+"} and changes[1]["content"] == " "):
        return _lower_case_parts, _BEYOND_LATIN
    return None, None


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. ``remember`` bounds the
    characters of the words kept in memory."""

    def __init__(self, path: str, remember: int = 6_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._remember, self._known, self._held = remember, {}, 0
        self.size = self._tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._cut, self._uncut = _way_to_cut(spec)
        self._merge = self._tokenizer.model.tokenize if spec["model"].get("type") == "BPE" else None
        self._added = [t["content"] for t in spec.get("added_tokens", [])]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]

    def _merged(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each of these words, all of them one split unit."""
        named = "\0".join(words).encode().decode("latin-1")
        for byte, name in _BYTE_NAMES:
            named = named.replace(byte, name)
        for name in named.split("\0"):
            ids = [token.id for token in self._merge(name)]
            yield struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        out = [b""] * len(texts)
        whole, cut = [], []
        for i, text in enumerate(texts):
            if text:
                alone = not self._cut or any(a in text for a in self._added) or not text.isascii() and self._uncut.search(text)
                (whole if alone else cut).append(i)
        for i, ids in zip(whole, self._whole([texts[i] for i in whole]) if whole else []):
            out[i] = ids
        if cut:
            parts, ends = self._cut([texts[i] for i in cut])
            parts = parts.dictionary_encode()
            words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = pa.array(self._ids_of(words), pa.large_binary()).take(parts.indices)
            _, places, held = ids.buffers()
            places = np.frombuffer(places, np.int64, len(ids) + 1)[ends].tolist()
            for i, start, end in zip(cut, places, places[1:]):
                out[i] = held[start:end].to_pybytes()
        return out

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each of these different words. When too many are known, all but these are forgotten."""
        collecting = gc.isenabled()
        gc.disable()  # else the collector walks all remembered words again and again
        try:
            found = list(map(self._known.get, words))
            new = [i for i, ids in enumerate(found) if ids is None]
            single = [i for i in new if _ONE_UNIT.fullmatch(words[i])] if self._merge else []
            for way, some in (self._merged, single), (self._whole, sorted(set(new).difference(single))):
                if some:
                    for i, ids in zip(some, way([words[i] for i in some])):
                        found[i] = self._known[words[i]] = ids
            self._held += sum(len(words[i]) for i in new)
            if self._held > self._remember:
                self._known = dict(zip(words, found))
                self._held = sum(map(len, words))
            return found
        finally:
            if collecting:
                gc.enable()


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, so that its words serve all tasks."""
    return TextEncoder(path)


def forget() -> None:
    """Free the words that this worker remembers. Spark reuses workers, so other tasks that need memory call this."""
    encoder.cache_clear()
