"""Byte-level BPE encoding and decoding by an automaton whose arcs follow from the merges.

A token sequence is what the merges make of its text exactly if no merge could have
joined across any of its token borders. So there is a state for every token, the last one
read, and an arc for every token that may follow. The merge of ``u`` and ``v`` removes the
arc ``v`` from the state of ``u``; the new token's state takes over the arcs of ``v``, and
wherever ``u`` could follow, the new token can. No table is compiled beforehand, as it would
have an arc for nearly every pair of tokens. Whether an arc exists is worked out by these rules
when a text first asks for it, and kept.

Texts are cut into words as the tokenizer's own pattern does, and all different words of
several texts run through the automaton side by side, as arrays. Decoding emits the bytes on the arcs.
"""

from __future__ import annotations

import json
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A worker remembers up to 2 ** ARC_BITS arcs.
ARC_BITS = 20
# Texts are encoded together until they have this many letters.
CHUNK_LETTERS = 1 << 20

_BLANK, _LETTER, _NUMBER, _OTHER, _END = range(5)
_APOSTROPHE = 39


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Automaton:
    """Encodes and decodes with the merges and added tokens of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        label = {vocabulary[token]: bytes(letters[c] for c in token) for token in vocabulary}
        self.added = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        label |= {number: text.encode() for text, number in self.added.items()}
        size = max(label) + 1
        # Bytes of all tokens in a row: where each token's start and how many there are.
        self.bytes = np.frombuffer(b"".join(label.values()), np.uint8)
        self.width, self.first = np.zeros(size, np.int64), np.zeros(size, np.int64)
        numbers = np.fromiter(label, np.int64, len(label))
        self.width[numbers] = widths = np.fromiter(map(len, label.values()), np.int64, len(label))
        self.first[numbers] = np.cumsum(widths) - widths
        # Made by merge number ``born``, from two ``parts``; single bytes were there before any merge.
        self.born, self.parts, merges = np.full(size, -1), np.zeros((size, 2), np.int64), {}
        for rank, pair in enumerate(model["model"]["merges"]):
            u, v = pair if isinstance(pair, list) else pair.split(" ")
            made, u, v = vocabulary[u + v], vocabulary[u], vocabulary[v]
            merges[u << 32 | v] = rank
            if self.born[made] < 0:
                self.born[made], self.parts[made] = rank, (u, v)
        self.merges = Lookup(merges, missing=len(merges))
        self._spell({raw: t for t, raw in label.items() if len(raw) == 1 or self.born[t] >= 0})
        # Arcs worked out so far, each at a place given by its two tokens; a later one may take the place.
        self.arc_key, self.arc = np.full(1 << ARC_BITS, -1), np.zeros(1 << ARC_BITS, bool)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.kinds = letter_kinds()

    def _spell(self, tokens: dict[bytes, int]) -> None:
        """Builds the tree of the tokens' bytes, with the longest token on the way to each node."""
        nodes, steps, longest = {b"": 0}, {}, [-1]
        self.shorter = np.full(len(self.width), -1)
        for raw in sorted(tokens):
            for end in range(1, len(raw) + 1):
                if raw[:end] not in nodes:
                    above = nodes[raw[:end - 1]]
                    steps[above << 8 | raw[end - 1]] = nodes[raw[:end]] = len(nodes)
                    longest.append(longest[above])
            # Tokens come in order, so those that this one begins with are in the tree and none below it is.
            self.shorter[tokens[raw]] = longest[nodes[raw]]
            longest[nodes[raw]] = tokens[raw]
        self.steps, self.longest = Lookup(steps, missing=-1), np.array(longest)

    def longest_tokens(self, buffer: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For every place in ``buffer``, the longest token that starts there and stays before ``end``."""
        found = np.empty(len(buffer), np.int64)
        at, node, depth = np.arange(len(buffer)), np.zeros(len(buffer), np.int64), 0
        while len(at):
            inside = at + depth < end[at]
            below = np.full(len(at), -1)
            below[inside] = self.steps[node[inside] << 8 | buffer[at[inside] + depth]]
            stop = below < 0
            found[at[stop]] = self.longest[node[stop]]
            at, node, depth = at[~stop], below[~stop], depth + 1
        return found

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the states of ``left`` have arcs for ``right`` after all merges."""
        key = left << 32 | right
        place = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ARC_BITS)).astype(np.int64)
        known, new = self.arc[place], np.flatnonzero(self.arc_key[place] != key)
        if len(new):
            known[new] = self._arcs(left[new], right[new])
            # Of several arcs with one place, the last one is written, to both tables.
            self.arc_key[place[new]], self.arc[place[new]] = key[new], known[new]
        return known

    def _arcs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Goes back through the merges: ``before`` is the first one not yet made. The later
        # token of the two took its arc from the part next to the border when it was made.
        found, at = np.ones(len(left), bool), np.arange(len(left))
        before = np.full(len(left), self.merges.missing)
        while len(at):
            joined = self.merges[left << 32 | right] < before
            found[at[joined]] = False
            born_left, born_right = self.born[left], self.born[right]
            more = ~joined & ((born_left >= 0) | (born_right >= 0))
            at, left, right, born_left, born_right = at[more], left[more], right[more], born_left[more], born_right[more]
            # The same merge further right comes second, so it can't take from the left token;
            # the same merge further left comes first, so it counts for the right one.
            later = born_left > born_right
            before = np.where(later, born_left, born_right + 1)
            left, right = np.where(later, self.parts[left, 1], left), np.where(later, right, self.parts[right, 0])
        return found

    def encode_words(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words that lie in a row in ``buffer``, and how many each word has.

        A word's tokens are the only path through the automaton that spells it. All words
        take their steps together. Longer arcs are tried first; a place that turned out to
        lead nowhere is not entered again, as a place can be reached in one state only.
        """
        longest = self.longest_tokens(buffer, np.repeat(end, end - start))
        taken = np.full(len(buffer) + 1, -1)  # by place: the arc taken from there
        came = np.full(len(buffer) + 1, -1)  # by place: where that arc started
        dead = np.zeros(len(buffer) + 1, bool)
        at, stop, last = start, end, np.full(len(start), -1)
        arc = longest[at]
        while len(at):
            until = at + self.width[arc]
            fits = ~dead[until]
            asked = np.flatnonzero(fits & (last >= 0))
            fits[asked] = self.follows(last[asked], arc[asked])
            taken[at[fits]] = arc[fits]
            inner = fits & (until < stop)  # a word's end is where the next one starts
            came[until[inner]] = at[inner]
            last, at = np.where(fits, arc, last), np.where(fits, until, at)
            going = at < stop
            at, stop, last, arc, fits = at[going], stop[going], last[going], arc[going], fits[going]
            arc = np.where(fits, longest[at], self.shorter[arc])
            while len(back := np.flatnonzero(arc < 0)):
                # No arc is left here: returns to the place before and tries a shorter one there.
                dead[at[back]], taken[at[back]] = True, -1
                at[back] = came[at[back]]
                arc[back] = self.shorter[taken[at[back]]]
                before = came[at[back]]
                last[back] = np.where(before < 0, -1, taken[before])
        used = taken[:-1] >= 0
        upto = np.append(0, np.cumsum(used))
        return taken[:-1][used].astype(np.int32), upto[end] - upto[start]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token numbers of each text; an added token's own text becomes that token."""
        pieces, of, fixed = [], [], []
        for i, text in enumerate(texts):
            for piece in self.cut.split(text) if self.cut and any(x in text for x in self.added) else (text,):
                fixed.append(self.added.get(piece, -1))
                pieces.append("" if piece in self.added else piece)
                of.append(i)
        found, done = [], 0
        while done < len(pieces):
            size = last = 0
            for last in range(done, len(pieces)):
                size += len(pieces[last])
                if size > CHUNK_LETTERS:
                    break
            found += self._encode_pieces(pieces[done:last + 1])
            done = last + 1
        found = [x if f < 0 else np.array([f], np.int32) for x, f in zip(found, fixed)]
        if len(found) == len(texts):
            return found
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        for i, x in zip(of, found):
            parts[i].append(x)
        return [np.concatenate(x) for x in parts]

    def _encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        buffer, start, end, piece = split_words(pieces, self.kinds)
        _, first, which = np.unique(words.xxh64(buffer, start, end), return_index=True, return_inverse=True)
        width = end[first] - start[first]
        until = np.cumsum(width)
        ids, size = self.encode_words(buffer[runs(start[first], width)], until - width, until)
        begin = np.cumsum(size) - size
        ids = ids[runs(begin[which], size[which])]
        count = np.bincount(piece, weights=size[which], minlength=len(pieces)).astype(np.int64)
        return np.split(ids, np.cumsum(count)[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokens' bytes spell."""
        return self.bytes[runs(self.first[ids], self.width[ids])].tobytes().decode("utf-8", "replace")


class Lookup:
    """Numbers by whole-number keys, for arrays of keys; ``missing`` stands for keys not there."""

    def __init__(self, entries: dict[int, int], missing: int):
        keys = np.fromiter(entries, np.int64, len(entries))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.values = np.append(np.fromiter(entries.values(), np.int64, len(entries))[order], missing)
        self.missing = missing

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.values[place], self.missing)


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` and so on, ``size`` of them, for one run after the other."""
    until = np.cumsum(size)
    return np.arange(until[-1] if len(until) else 0) + np.repeat(start - until + size, size)


def letter_kinds() -> np.ndarray:
    """For every code point: white space, letter, number or anything else."""
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.full(0x110001, _OTHER, np.uint8)
    for kind, pattern in ((_BLANK, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, points):
            a, b = ord(run[0][0]), ord(run[0][-1])
            if a < 0xD800 < b:
                kinds[a:0xD800], kinds[0xE000:b + 1] = kind, kind
            else:
                kinds[a:b + 1] = kind
    kinds[-1] = _END
    return kinds


def split_words(pieces: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts as byte-level BPE does: UTF-8 bytes, each word's start and end, and its text's number.

    The rule is this pattern, worked out on arrays:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    points = np.zeros(sizes.sum() + len(pieces) + 1, np.uint32)
    stops = np.cumsum(sizes + 1)  # one place more after each text, for its end
    text = np.ones(len(points), bool)
    text[0], text[stops] = False, False
    points[text] = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[points]
    kind[~text] = _END
    begins = np.zeros(len(points), bool)
    begins[1:] = (kind[1:] != kind[:-1]) & text[1:]
    # A run takes one space before it along; any other white space before it is a word of its own.
    run = np.flatnonzero(begins & (kind != _BLANK) & (np.roll(kind, 1) == _BLANK))
    begins[run - 1] = True
    spaced = run[points[run - 1] == 32]
    begins[spaced] = False
    # Contractions: an apostrophe that starts a word, and the letters that belong to it.
    mark = np.flatnonzero(begins & (points == _APOSTROPHE))
    if len(mark):
        one = points[np.minimum(mark + 1, len(points) - 1)]
        two = points[np.minimum(mark + 2, len(points) - 1)]
        length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            length[(one == ord(a)) & (two == ord(b))] = 2
        mark, length = mark[length > 0], length[length > 0]
        begins[mark + 1] = False
        after = mark + length + 1
        begins[after[text[after]]] = True
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    width[~text] = 0
    offset = np.cumsum(width) - width
    at = np.flatnonzero(begins)
    start = offset[at]
    buffer = np.frombuffer("".join(pieces).encode("utf-8", "surrogatepass"), np.uint8)
    end = np.append(start[1:], len(buffer)) if len(start) else start
    return buffer, start, end, np.searchsorted(stops, at, side="right")


_compiled: dict[str, Automaton] = {}


def _automaton(definition: str) -> Automaton:
    """The automaton of a definition, compiled once in each worker."""
    key = str(hash(definition))
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Automaton(definition)
    return _compiled[key]


class Tokenizer:
    """Columns of token numbers and of decoded text, by the tokenizer in the JSON file ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        # A vocabulary file has a fixed size of a few megabytes.
        self.definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(self, text: Column | str) -> Column:
        """``array<int>`` of tokens; a null text counts as empty."""
        definition = self.definition

        @F.pandas_udf("array<int>")
        def bpe_encode(texts: pd.Series) -> pd.Series:
            found = _automaton(definition.value).encode([x if isinstance(x, str) else "" for x in texts])
            return pd.Series(found, dtype=object)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of an array of tokens; null gives an empty text."""
        definition = self.definition

        @F.pandas_udf("string")
        def bpe_decode(tokens: pd.Series) -> pd.Series:
            decode = _automaton(definition.value).decode
            return pd.Series(["" if x is None else decode(x) for x in tokens], dtype=object)

        return bpe_decode(ids)
