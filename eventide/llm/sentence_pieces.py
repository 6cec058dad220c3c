"""Encoding with a SentencePiece model that keeps each piece's place in the source.

The model's compiled character map is a trie over UTF-8 bytes. Normalisation
replaces the longest prefix that the trie knows, again and again, and records
for every normalised byte the source byte it came from. Piece lengths summed
over the normalised text then give each piece's span of source bytes.

Models whose map is empty and whose pieces never hold a space after another
character (checked when loading) cannot merge across word starts. Their texts
are split into words; those met before come from a bounded cache, and the rest
are encoded together.
"""

from __future__ import annotations

import functools
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from eventide.llm.texts import text_udf

SPACE = "▁"
CACHED_WORDS = 400_000
CACHED_PIECES = 8 * CACHED_WORDS
RESULT = "struct<ids:array<int>,ends:array<int>,decoded:string>"
RESULT_ARROW = pa.struct([("ids", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("decoded", pa.string())])


class CharacterMap:
    """Longest-prefix replacement through a compiled character map.

    The map's bytes hold the trie's size, the trie as 32-bit units and the
    replacement strings, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.strings = compiled[4 + size :]

    def replacement(self, data: bytes, at: int) -> tuple[bytes, int]:
        """What stands for the source at `at`, and how many source bytes it takes."""
        found = None
        if self.units:
            node = self._children(0, self.units[0])
            for i in range(at, len(data)):
                node ^= data[i]
                unit = self.units[node]
                if unit & 0x800000FF != data[i]:
                    break
                node = self._children(node, unit)
                if unit >> 8 & 1:
                    found = self.units[node] & 0x7FFFFFFF, i + 1 - at
        if found:
            start, taken = found
            return self.strings[start : self.strings.index(b"\0", start)], taken
        lead = data[at]
        taken = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return data[at : at + taken], taken

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


def normalise(text: str, characters: CharacterMap, squeeze: bool, prefix: bool) -> tuple[bytes, np.ndarray]:
    """The normalised text with escaped spaces, and the source byte each of its bytes comes from.

    The positions have one entry more than the text: the end of the source.
    `squeeze` drops spaces at both ends and repeated ones; `prefix` puts one in front.
    """
    data, out, source, at = text.encode(), [], [], 0
    while at < len(data):
        new, taken = characters.replacement(data, at)
        for byte in new:
            if not (squeeze and byte == 0x20 and (not out or out[-1] == 0x20)):
                out.append(byte)
                source.append(at)
        at += taken
    while squeeze and out and out[-1] == 0x20:
        out.pop()
        source.pop()
    if prefix and out:
        out.insert(0, 0x20)
        source.insert(0, source[0])
    spaces = np.array(out, dtype=np.uint8) == 0x20
    positions = np.repeat(np.array(source, dtype=np.int64), np.where(spaces, len(SPACE.encode()), 1))
    return bytes(out).replace(b" ", SPACE.encode()), np.append(positions, len(data))


class Codec:
    """A loaded model: ids, source spans and decoded text of whole texts."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.squeeze, self.prefix = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        # Bytes that each piece takes of the normalised text, and of a source that it equals but for spaces.
        self.widths = np.array([1 if x.type == kinds.BYTE else len(x.piece.encode()) for x in spec.pieces], dtype=np.int64)
        self.plain_widths = np.array([1 if x.type == kinds.BYTE else len(x.piece.replace(SPACE, " ").encode()) for x in spec.pieces], dtype=np.int64)
        self.by_word = (
            not rules.precompiled_charsmap
            and not self.squeeze
            and self.prefix
            and rules.escape_whitespaces
            and spec.trainer_spec.byte_fallback
            and not spec.trainer_spec.treat_whitespace_as_suffix
            and all(SPACE not in x.piece.lstrip(SPACE) and x.type != kinds.USER_DEFINED for x in spec.pieces)
        )
        self.space_id = self.pieces.piece_to_id(SPACE)
        self.opens = np.array([x.piece.startswith(SPACE) for x in spec.pieces])
        self.blank = np.array([not x.piece.strip(SPACE) for x in spec.pieces])
        # A cached word has a number; its pieces lie in `known` from `first` on.
        self.numbers: dict[str, int] = {}
        self.count = 0
        self.known = np.zeros(CACHED_PIECES, dtype=np.int32)
        self.first = np.zeros(CACHED_WORDS + 1, dtype=np.int64)

    def _library(self, text: str) -> np.ndarray:
        return np.asarray(self.pieces.encode(text, return_type="numpy"), dtype=np.int32)

    def ids(self, text: str) -> np.ndarray:
        """The ids that the library's own encoding of the whole text has."""
        if not self.by_word or SPACE in text or not text:
            return self._library(text)
        words, trailing = text.split(" "), 0
        if "" in words:
            words, trailing = self._with_spaces(words)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            found = self._library(" ".join(new))
            # A word begins where a piece opens with a space and none was open already.
            begins = self.opens[found]
            begins[1:] &= ~self.blank[found[:-1]]
            at, used = self.count, self.first[self.count]
            if at + len(new) > CACHED_WORDS or used + len(found) > CACHED_PIECES:
                self.numbers.clear()
                self.count = 0
                return self._library(text)
            self.known[used : used + len(found)] = found
            self.count += len(new)
            self.first[at : self.count + 1] = np.append(begins.nonzero()[0], len(found)) + used
            numbers[missing] = np.arange(at, self.count)
            self.numbers.update(zip(new, range(at, self.count), strict=True))
        lengths = self.first[numbers + 1] - self.first[numbers]
        before = np.cumsum(lengths) - lengths
        ids = self.known[np.repeat(self.first[numbers] - before, lengths) + np.arange(lengths.sum())]
        if trailing:
            last = [self.space_id] if trailing == 1 else self._library(" " * (trailing - 1))
            ids = np.concatenate([ids, np.asarray(last, dtype=np.int32)])
        return ids

    @staticmethod
    def _with_spaces(words: list[str]) -> tuple[list[str], int]:
        """Repeated spaces go to the word after them; those at the end are counted."""
        out, run = [], 0
        for word in words:
            if word:
                out.append(" " * run + word)
                run = 0
            else:
                run += 1
        return out, run

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in the source's UTF-8 bytes; it begins where the one before ends."""
        if not len(ids):
            return np.zeros(0, dtype=np.int64)
        if self.by_word and SPACE not in text:
            return np.cumsum(self.plain_widths[ids]) - 1
        normal, source = normalise(text, self.characters, self.squeeze, self.prefix)
        widths = self.widths[ids]
        unknown = self.pieces.unk_id()
        if unknown in ids:
            surfaces = self.pieces.encode(text, return_type=str)
            widths = np.array([len(s.encode()) if i == unknown else w for i, s, w in zip(ids, surfaces, widths, strict=True)])
        return source[np.minimum(np.cumsum(widths), len(normal))]

    def __call__(self, texts: list[str | None]) -> pa.Array:
        rows = []
        for text in texts:
            text = text or ""
            ids = self.ids(text)
            # A text's bytes can be counted in 32 bits: Spark's strings are no longer than that.
            rows.append((ids, self.ends(text, ids).astype(np.int32), self.pieces.decode(ids)))
        offsets = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
        ids, ends = (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[k] for r in rows]) if rows else [], pa.int32())) for k in (0, 1))
        return pa.StructArray.from_arrays([ids, ends, pa.array([r[2] for r in rows], pa.string())], fields=list(RESULT_ARROW))


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file from any storage that Spark reads; executors get its bytes."""
    path = path if "://" in path else f"file://{path}" if path.startswith("/") else path
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


def encode(docs: DataFrame, model: bytes, text: str = "text", output: str = "pieces") -> DataFrame:
    """Add one struct column: piece ids, where each ends in the source's bytes, and the decoded text.

    Every column of `docs` stays; one already named like `output` is replaced.
    Null and empty texts have no pieces and decode to the empty text. Equal
    texts get equal results.
    """
    return docs.withColumn(output, text_udf(lambda: _codec(model), RESULT)(F.col(text)))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every document; per document the piece count and digests of ids and decoded text."""
    coded = encode(docs.select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("pieces.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("pieces.ends", F.lit(-1)), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
