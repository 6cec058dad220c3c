"""Byte-pair encoding over a trie of words, so that shared prefixes are encoded once.

Every prefix of a word has one encoding, and its last token says all about it:
cut that token off, and what is left is again a prefix with its own last token.
Words new to a task go into a trie, each walked down to its end before the next
one begins, in sorted order. A node keeps the last token of the prefix that it
stands for, found from the nodes above it; a word is then read off backwards.
Texts are put together from the encodings of their words.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from eventide.llm.texts import STEP_CHARS, grouped, text_udf

# What a task keeps of the words that it met: their ids, and the trie, which starts anew when full.
CACHED_WORDS = 300_000
TRIE_NODES = 200_000
RESULT = "struct<ids:binary,decoded:string>"
# Characters that all Unicode versions class alike: up to Armenian, punctuation, Chinese.
# Texts with others are split into words by the tokenizers library.
COMMON = (0, 0x557), (0x2010, 0x205E), (0x4E00, 0x9FA5)
SPACES = r"\t-\r \x85\xa0\u2028\u2029\u202f"
NEVER = 1 << 40


def _class(kind: str) -> str:
    """The common characters of a category (L for letters, N for numbers), as a pattern's class."""
    return "".join(re.escape(chr(i)) for a, b in COMMON for i in range(a, b + 1) if unicodedata.category(chr(i))[0] == kind)


@functools.cache
def _patterns() -> tuple[re.Pattern, re.Pattern]:
    """One for the words of common characters, and one that finds any other character."""
    letters, numbers = _class("L"), _class("N")
    words = rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    return re.compile(words), re.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in COMMON) + "]")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, mapped to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """A loaded vocabulary: ids and decoded text of whole texts."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not plain or spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level vocabularies without normalisation are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on their neighbours are not supported")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.words, self.rare = _patterns()
        self.added = {t["content"]: t["id"] for t in added}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self._load(model)
        self.bytes = {i: token for token, i in self.vocabulary.items()} | {i: content.encode() for content, i in self.added.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes}
        self.lengths = {i: len(token) for i, token in self.bytes.items()}
        self.known: dict[str, bytes] = {}
        self._plant()

    def _load(self, model: dict) -> None:
        """Tokens by their bytes, and for each the merge that makes it."""
        letters, vocabulary = _byte_letters(), model["vocab"]
        raw = {token: bytes(map(letters.__getitem__, token)) for token in vocabulary}
        self.vocabulary = {raw[token]: i for token, i in vocabulary.items()}
        self.size = size = max(vocabulary.values()) + 1
        self.made, self.left, self.right, self.ranks = [-1] * size, [-1] * size, [-1] * size, {}
        usable = {i for token, i in self.vocabulary.items() if len(token) == 1}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.made[token] >= 0 or max(self.made[left], self.made[right]) >= rank:
                raise ValueError("a token must have one merge, listed after those of its parts")
            self.made[token], self.left[token], self.right[token] = rank, left, right
            self.ranks[left * size + right] = rank
            # Some tokens never come out of their own bytes, as another merge goes first.
            if left in usable and right in usable and not self._merge(left, right, rank):
                usable.add(token)
        # Every ending of a token, with the token's id if it is one itself.
        self.endings = {token[i:]: -1 for token in self.vocabulary for i in range(len(token))}
        self.endings |= {token: i for token, i in self.vocabulary.items() if i in usable}
        self.apart = functools.lru_cache(maxsize=1 << 17)(lambda pair: not self._merge(*divmod(pair, size)))

    def _merge(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether a merge before `until` would join the two tokens' bytes across their border.

        Goes back in time: the merge that made either border token last is
        undone first. Of equal merges, those further left come first.
        """
        until_left = until_right = until
        while True:
            rank = self.ranks.get(left * self.size + right, NEVER)
            if rank < until_left and rank <= until_right and rank < NEVER:
                return True
            if self.made[left] > self.made[right]:
                until_left, left = self.made[left], self.right[left]
            elif self.made[right] >= 0:
                until_right, right = self.made[right], self.left[right]
            else:
                return False

    def _plant(self) -> None:
        """An empty trie: its edges, and the last token of each node's prefix."""
        self.edges: dict[int, int] = {}
        self.last = array("i", [-1])

    def _last_token(self, word: bytes, end: int, path: list[int]) -> int:
        """The last token of the word's first `end` bytes; `path` has the nodes of all shorter prefixes."""
        endings, found, at = self.endings, [], end - 1
        while at >= 0 and (token := endings.get(word[at:end])) is not None:
            found.append(token)
            at -= 1
        while found:
            at, token = at + 1, found.pop()
            if token >= 0 and (not at or self.apart(self.last[path[at]] * self.size + token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _add(self, word: bytes) -> bytes:
        """Walk a word down the trie, adding what is missing, and read its ids off backwards."""
        if len(self.last) > TRIE_NODES:
            self._plant()
        edges, last, node, path = self.edges, self.last, 0, [0]
        for end, byte in enumerate(word, 1):
            edge = node << 8 | byte
            node = edges.get(edge, 0)
            if not node:
                token = self._last_token(word, end, path)
                node = edges[edge] = len(last)
                last.append(token)
            path.append(node)
        ids, end = [], len(word)
        while end:
            token = last[path[end]]
            ids.append(self.packed[token])
            end -= self.lengths[token]
        return b"".join(reversed(ids))

    def _words(self, text: str) -> list[str]:
        if self.rare.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.words.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, four bytes each, the lowest first."""
        split = []
        for text in texts:
            parts, at = [], 0
            for mark in self.marks.finditer(text):
                parts += [*self._words(text[at : mark.start()]), mark[0]]
                at = mark.end()
            split.append(parts + self._words(text[at:]))
        new = sorted(word for word in set().union(*split) if word not in self.known)
        for word in new:
            self.known[word] = self.packed[self.added[word]] if word in self.added else self._add(word.encode())
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        # Frequent words come first; those met when the cache is full serve these texts only.
        for word in new[: max(len(self.known) - CACHED_WORDS, 0)]:
            del self.known[word]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")

    def __call__(self, texts: list[str | None]) -> pa.Array:
        # Words are split group by group, as they take far more memory than their text.
        found = [self._coded([])]
        for group in grouped((text or "" for text in texts), STEP_CHARS):
            found.append(self._coded(self.encode(group)))
        return pa.concat_arrays(found)

    def _coded(self, ids: list[bytes]) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(self.decode, ids), pa.string())], ["ids", "decoded"])


@functools.lru_cache(maxsize=1)
def _codec(spec: bytes) -> Codec:
    return Codec(spec)


def encode(docs: DataFrame, spec: bytes, text: str = "text", output: str = "tokens") -> DataFrame:
    """Add one struct column: the packed ids of each whole text, and the text decoded from them.

    Ids are unsigned 32-bit numbers, lowest byte first, as training jobs map
    them from files. Every column of `docs` stays; one already named like
    `output` is replaced. Null and empty texts have no ids and decode to the
    empty text. Equal texts get equal results. Strings of the vocabulary's
    added tokens count as these tokens wherever a text holds them.
    """
    return docs.withColumn(output, text_udf(lambda: _codec(spec), RESULT)(F.col(text)))


def token_digests(docs: DataFrame, spec: bytes) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of ids and decoded text."""
    coded = encode(docs.select("doc_id", "text"), spec)
    return coded.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
