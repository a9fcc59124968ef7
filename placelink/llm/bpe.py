"""Byte-pair encoding and decoding of whole texts.

Speculate and verify: greedy longest-match proposes tokens for every distinct
word of a slice, all adjacent token pairs are checked together for
compatibility, and only words with an incompatible pair are merged exactly.

Why the check is sufficient. Merge rules are applied in rank order, and a
token is created by a rule of higher rank than the tokens it is made of. So a
token sequence is the encoding of a word exactly if every token encodes to
itself and no merge rule would have joined the two sides of a token boundary
while both sides were still being built.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placelink.llm.columns import add_columns, binary_array, ragged, utf8

_LETTER, _NUMBER, _SPACE, _OTHER, _UNKNOWN = 1, 2, 3, 4, 255
_NEVER = np.int64(1) << 40
# Endings split off after an apostrophe, as the byte-level split pattern lists them.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Distinct words whose encoding a worker remembers.
_REMEMBERED = 600_000
# Longest word in bytes that is merged together with others; the rest use a heap each.
_SHORT = 64


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Table:
    """Integer-to-integer hash table on numpy arrays, filled once, read many keys at a time."""

    def __init__(self, keys, values):
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int64)
        bits = max(4, int(len(keys)).bit_length() + 2)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)
        at = self._slot(keys)
        while len(keys):  # linear probing: of several keys for a free slot, one gets it
            free = np.flatnonzero(self.keys[at] < 0)
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray, missing: int) -> np.ndarray:
        at = self._slot(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.values[at], missing)
        left = np.flatnonzero((there != keys) & (there >= 0))
        while len(left):
            at[left] = (at[left] + 1) & self.mask
            there = self.keys[at[left]]
            hit = there == keys[left]
            found[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (there >= 0)]
        return found


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format
    of the ``tokenizers`` library. ``encode`` works on Arrow string arrays."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, byte_of = parsed["model"], _byte_characters()
        to_bytes = lambda text: bytes(byte_of[c] for c in text)
        self.special = {t["content"].encode(): t["id"] for t in parsed["added_tokens"]}
        ids = {to_bytes(token): i for token, i in model["vocab"].items() if token.encode() not in self.special}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        content = [b""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            content[i] = token
        self.content = pa.array(content, pa.large_binary())
        self.decimal = pa.array([b"%d," % i for i in range(self.size)], pa.large_binary())
        self.ids = ids

        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.rank = np.full(self.size, -1)
        pairs, made = [], []
        for rank, merge in enumerate(model["merges"]):
            a, b = (to_bytes(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pairs.append(ids[a] * self.size + ids[b])
            token = ids[a + b]
            made.append(token)
            if self.rank[token] < 0:
                self.left[token], self.right[token], self.rank[token] = ids[a], ids[b], rank
        self.merge_rank = _Table(pairs, np.arange(len(pairs)))
        self.merged = np.array(made)
        self.byte_token = np.array([ids[bytes([b])] for b in range(256)])
        self.merge_of = dict(zip(pairs, zip(range(len(made)), made)))
        self._check_tokens()
        self._build_trie(ids)
        self.classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self.splitter = None
        self._forget()

    # ------------------------------------------------------------ vocabulary

    def _check_tokens(self) -> None:
        """Find the tokens that encode to themselves."""
        made = np.flatnonzero(self.rank >= 0)
        own = np.ones(self.size, bool)
        own[made] = self._compatible(self.left[made], self.right[made], self.rank[made])
        for t in made[np.argsort(self.rank[made])]:
            own[t] &= own[self.left[t]] and own[self.right[t]]
        self.whole = own

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        nodes, tokens, keys, targets = {b"": 0}, [-1], [], []
        for token in sorted(ids):
            for n in range(1, len(token) + 1):
                prefix = token[:n]
                if prefix not in nodes:
                    nodes[prefix] = len(tokens)
                    keys.append(nodes[prefix[:-1]] * 256 + prefix[-1])
                    targets.append(len(tokens))
                    tokens.append(ids.get(prefix, -1))
        self.next_node, self.node_token = _Table(keys, targets), np.array(tokens)

    def _compatible(self, a: np.ndarray, b: np.ndarray, until=_NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when both are built side by side.

        Going back in time, ``x`` is the last part of ``a`` and ``y`` the first
        part of ``b``; each exists until the rule that used it up. A rule
        joining x and y wins if it comes before both of those rules; on equal
        rank the leftmost place wins, which is the one joining x and y only
        against the rule using up y.
        """
        fine, index = np.ones(len(a), bool), np.arange(len(a))
        x, y = np.array(a), np.array(b)
        x_until, y_until = (np.broadcast_to(np.asarray(until, np.int64), len(a)).copy() for _ in range(2))
        while len(index):
            joined = self.merge_rank.find(x * self.size + y, _NEVER)
            clash = (joined < x_until) & (joined <= y_until)
            fine[index[clash]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            go = ~clash & ((rank_x >= 0) | (rank_y >= 0))
            index, x, y, x_until, y_until, rank_x, rank_y = (
                v[go] for v in (index, x, y, x_until, y_until, rank_x, rank_y))
            back_x = rank_x > rank_y
            x_until, y_until = np.where(back_x, rank_x, x_until), np.where(back_x, y_until, rank_y)
            x, y = np.where(back_x, self.right[x], x), np.where(back_x, y, self.left[y])
        return fine

    # ----------------------------------------------------------------- words

    def _character_classes(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other, as the tokenizer's own splitter sees
        each character; it is asked once per character."""
        found = self.classes[points]
        for p in np.unique(points[found == _UNKNOWN]):
            if self.splitter is None:
                from tokenizers.pre_tokenizers import ByteLevel
                self.splitter = ByteLevel(add_prefix_space=False, use_regex=True)
            joins = lambda c: len(self.splitter.pre_tokenize_str(c + chr(p))) == 1
            self.classes[p] = (_LETTER if joins("a") else _NUMBER if joins("1") else
                               _OTHER if joins("!") else _SPACE)
        return self.classes[points]

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets of the words of all rows (they cover every byte), and
        the byte positions of special tokens.

        Words are runs of one character class. The last space of a run of white
        space goes to what follows; contractions are split off.
        """
        if not len(data):
            return np.zeros(1, np.int64), np.zeros(0, np.int64)
        raw = data.tobytes()
        at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        kind = self._character_classes(points)
        n = len(points)

        edge = np.zeros(n + 1, bool)  # where a row or special token begins or ends
        special = []
        for token in self.special:
            p = raw.find(token)
            while p >= 0:
                row = np.searchsorted(offsets, p, side="right")
                if p + len(token) <= offsets[row]:
                    special.append((p, p + len(token)))
                    p = raw.find(token, p + len(token))
                else:
                    p = raw.find(token, p + 1)
        edge[np.searchsorted(at, offsets[offsets < len(data)])] = True
        edge[[0, n]] = True
        inner = np.zeros(n + 1, bool)
        for s, e in special:
            s, e = np.searchsorted(at, [s, e])
            edge[[s, e]] = True
            inner[s + 1:e] = True

        start = edge.copy()
        start[1:n] |= kind[1:] != kind[:-1]
        # White space before something else in the same row: its last character stands apart.
        space = kind == _SPACE
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:n])
        start[last] = True
        attached = last[points[last] == 32]
        start[attached + 1] = False
        # Contractions: an apostrophe that begins a word.
        quote = np.flatnonzero((points == 39) & start[:n])
        for ending in _CONTRACTIONS:
            q = quote[quote + len(ending) < n]
            fits = np.ones(len(q), bool)
            for k, c in enumerate(ending, 1):
                fits &= (points[q + k] == c) & ~edge[q + k]
            q = q[fits]
            start[q + 1] = False
            start[q + 1 + len(ending)] = True
        start[inner] = False
        at = np.append(at, len(data))
        return at[start], np.array([s for s, _ in special], np.int64)

    # -------------------------------------------------------------- encoding

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.known_start, self.known_length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_tokens = np.zeros(0, np.int32)

    def _greedy(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest-match tokens of every word: word index and token, in order."""
        word, token = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        index = np.flatnonzero(offsets[1:] > offsets[:-1])
        at, end = offsets[:-1][index], offsets[1:][index]
        node, best, best_end = np.zeros_like(at), np.full(len(at), -1), at.copy()
        while len(index):
            more = at < end
            step = np.full(len(at), -1)
            step[more] = self.next_node.find(node[more] * 256 + data[at[more]], -1)
            on = step >= 0
            node = np.where(on, step, 0)
            at = at + on
            found = np.where(on, self.node_token[node], -1)
            best, best_end = np.where(found >= 0, found, best), np.where(found >= 0, at, best_end)
            word.append(index[~on])
            token.append(best[~on])
            at = np.where(on, at, best_end)
            keep = on | (at < end)
            index, at, end, node, best, best_end = (v[keep] for v in (index, at, end, node, best, best_end))
        word, token = np.concatenate(word), np.concatenate(token)
        order = np.argsort(word, kind="stable")
        return word[order], token[order]

    def merge(self, word: bytes) -> list[int]:
        """Encode one word by applying the merge rules in rank order."""
        tokens = [self.ids[bytes([b])] for b in word]
        before, after = list(range(-1, len(tokens) - 1)), [*range(1, len(tokens)), -1]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j >= 0 and (rule := self.merge_of.get(tokens[i] * self.size + tokens[j])):
                heapq.heappush(heap, (rule[0], i, tokens[i], tokens[j], rule[1]))

        for i in range(len(tokens)):
            offer(i)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [t for t in tokens if t >= 0]

    def _merge_all(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words by the merge rules, one merge per word and round:
        word index and token, in order."""
        token = self.byte_token[data[ragged(starts, lengths)]]
        word = np.repeat(np.arange(len(starts)), lengths)
        done_word, done_token = [], []

        def ranks(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(token) - 1)
            found = self.merge_rank.find(token[at] * self.size + token[after], _NEVER)
            return np.where((after > at) & (word[after] == word[at]), found, _NEVER)

        rank = ranks(np.arange(len(token)))
        while len(token):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            least = np.minimum.reduceat(rank, first)
            open_ = np.repeat(least < _NEVER, size)
            done_word.append(word[~open_])
            done_token.append(token[~open_])
            at = np.flatnonzero((rank == np.repeat(least, size)) & open_)
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])] if len(at) else at
            token[at] = self.merged[rank[at]]
            open_[at + 1] = False
            place = np.cumsum(open_) - 1
            token, word, rank = token[open_], word[open_], rank[open_]
            at = place[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = ranks(changed)
        word, token = np.concatenate(done_word), np.concatenate(done_token)
        order = np.argsort(word, kind="stable")
        return word[order], token[order]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words, joined, and the number of tokens of each."""
        _, raw_offsets, raw = words.buffers()
        offsets = np.frombuffer(raw_offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(raw, np.uint8)
        word, token = self._greedy(data, offsets)
        fails = np.zeros(len(words), bool)
        fails[word[~self.whole[token]]] = True
        near = np.flatnonzero(word[1:] == word[:-1])
        pairs, place = np.unique(token[near] * self.size + token[near + 1], return_inverse=True)
        fits = self._compatible(pairs // self.size, pairs % self.size)
        fails[word[near[~fits[place]]]] = True
        words_of, tokens_of = [word[~fails[word]]], [token[~fails[word]]]
        sizes = np.diff(offsets)
        short = np.flatnonzero(fails & (sizes <= _SHORT))
        if len(short):
            place, merged = self._merge_all(data, offsets[short], sizes[short])
            words_of.append(short[place])
            tokens_of.append(merged)
        for i in np.flatnonzero(fails & (sizes > _SHORT)):
            merged = self.merge(data[offsets[i]:offsets[i + 1]].tobytes())
            words_of.append(np.full(len(merged), i))
            tokens_of.append(np.array(merged))
        word, token = np.concatenate(words_of), np.concatenate(tokens_of)
        order = np.argsort(word, kind="stable")
        return token[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows, joined, and row offsets into them. Null is empty."""
        data, offsets = utf8(strings)
        starts, special = self._split(data, offsets)
        encoded = pc.dictionary_encode(binary_array(data, starts))
        distinct = encoded.dictionary
        if len(self.known) > _REMEMBERED:
            self._forget()
        names = distinct.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self.known.get, names, itertools.repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(rows < 0)
        if len(new):
            tokens, lengths = self.encode_words(distinct.take(pa.array(new)))
            base = len(self.known_tokens)
            rows[new] = np.arange(len(self.known_length), len(self.known_length) + len(new))
            self.known.update(zip(names[new], rows[new].tolist()))
            self.known_start = np.concatenate([self.known_start, base + np.cumsum(lengths) - lengths])
            self.known_length = np.concatenate([self.known_length, lengths])
            self.known_tokens = np.concatenate([self.known_tokens, tokens])
        codes = rows[encoded.indices.to_numpy()]
        lengths = self.known_length[codes]
        tokens = self.known_tokens[ragged(self.known_start[codes], lengths)]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        if len(special):
            tokens, ends = self._place_special(data, tokens, ends, starts, special)
        return tokens, ends[np.searchsorted(starts, offsets)]

    def _place_special(self, data, tokens, ends, starts, special):
        """Replace the tokens of special words by their ids."""
        for word in np.searchsorted(starts, special)[::-1]:
            text = data[starts[word]:starts[word + 1]].tobytes()
            tokens = np.concatenate([tokens[:ends[word]], np.array([self.special[text]], np.int32),
                                     tokens[ends[word + 1]:]])
            ends[word + 1:] += 1 - (ends[word + 1] - ends[word])
        return tokens, ends

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Text of every row of token ids; bytes that are no UTF-8 become U+FFFD."""
        data, ends = joined(self.content, tokens)
        return [str(data[ends[a]:ends[b]], "utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]


def joined(table: pa.Array, items: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of ``table[items]`` one after another, and the offset of each item."""
    taken = table.take(pa.array(items))
    _, offsets, data = taken.buffers()
    return memoryview(data or b""), np.frombuffer(offsets, np.int64)[:len(items) + 1]


@functools.lru_cache(maxsize=2)
def load_bpe(spec: str) -> ByteBpe:
    """Encoder for a vocabulary file's content; each Python process builds it once."""
    return ByteBpe(spec)


def with_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus ``token_ids`` (array of int) of every whole text, and
    ``decoded``, the text read back from these ids.

    ``vocabulary`` is the content of a byte-level tokenizer's JSON file. The
    ids are those of the ``tokenizers`` library without added special tokens;
    special tokens written in a text are recognised. Null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        bpe = load_bpe(shared.value)

        def compute(texts: pa.Array) -> list:
            tokens, offsets = bpe.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32()))
            return [lists, pa.array(bpe.decode(tokens, offsets), pa.string())]
        return compute
    return add_columns(docs, text, make, "token_ids array<int>, decoded string", keep)
