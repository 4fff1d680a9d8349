"""SentencePiece BPE encoding and decoding, exact and in linear time per word.

A merge-type encoding is the only token sequence whose neighbours all survive
being merged again together. So instead of running the merges over a text, the
encoder walks it with the longest vocabulary piece at each position (found in
an Aho-Corasick automaton), keeps a piece only if merging it again with its left
neighbour gives the same two pieces, and steps back to the next shorter piece
when it gets stuck. Positions that led nowhere are marked in a bit field and
never tried twice.

No piece of a word-splitting vocabulary holds a space mark after another
character, so a text is encoded word by word, and each distinct word once per
worker. Empty and NULL texts give an empty id list, which decodes to ''.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetplan.session import ship_package

MARK = "▁"  # stands for a space inside pieces
UNIT = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
BATCH_ROWS = 1000  # texts tokenised before their ids are handed on
LONGEST = 64  # characters looked at for one piece; vocabularies stay well below
CACHED_WORDS = 800_000  # distinct words a worker remembers before it starts afresh


class PieceCodec(dict):
    """Encoder and decoder for one model file; as a dict, packed int32 ids by word."""

    def __init__(self, model_path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.score, self.ids, self.surface = {}, {}, []
        self.unknown = model.unk_id()
        self.bytes: list[int | None] = [None] * 256
        self.matches = ahocorasick.Automaton()
        for i, piece in enumerate(self.text):
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif model.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(piece.replace(MARK, " ").encode())
                if not model.is_unused(i):
                    self.score[piece] = model.get_score(i)
                    self.ids[piece] = i
                    self.matches.add_word(piece, i)
        self.matches.make_automaton()
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.score):
            raise ValueError("the vocabulary has pieces that span words")
        self._fits: dict[tuple[int, int], bool] = {}
        self.misses = 0

    def merged(self, text: str) -> list[str]:
        """The pieces that merging ``text`` from single characters ends with."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces stay apart, just so, when they are merged again."""
        known = self._fits.get((left, right))
        if known is None:
            a, b = self.text[left], self.text[right]
            known = self._fits[left, right] = self.merged(a + b) == [a, b]
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word with its leading space marks."""
        if word.startswith(MARK * 2):
            return self._encode_spaced(word)
        return self._walk(word)

    def _encode_spaced(self, word: str) -> list[int]:
        # All-space pieces share one score, so position decides between them:
        # the word is encoded first, then the spaces left before it are merged.
        rest = word.lstrip(MARK)
        spaces = len(word) - len(rest)
        tail = self._walk(MARK + rest) if rest else []
        joined = bool(rest) and tail[0] != self._single(MARK)[0]
        lead = self.merged(MARK * (spaces - joined))
        return [i for part in lead for i in self._single(part)] + (tail if joined else tail[1:])

    def _single(self, piece: str) -> list[int]:
        if piece in self.score:
            return [self.ids[piece]]
        ids = [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return [self.unknown] if None in ids else ids

    def _walk(self, word: str) -> list[int]:
        n, ids_of, reach, known = len(word), self.ids.get, self.matches.longest_prefix, self._fits
        failed = bytearray(n // 8 + 1)
        starts: list[int] = []  # where each piece taken begins
        taken: list[int] = []  # its id; -1 for a character outside the vocabulary
        at, before, longest = 0, -1, LONGEST
        while at < n:
            rest = word[at : at + longest]
            length = reach(rest)
            while length:
                i = ids_of(rest[:length])
                if i is not None:
                    end = at + length
                    if not failed[end >> 3] >> (end & 7) & 1:
                        if before < 0:
                            break
                        fits = known.get((before, i))
                        if fits or fits is None and self.fits(before, i):
                            break
                length -= 1
            else:
                i, end = -1, at + 1
                length = longest and ids_of(word[at]) is None and not failed[end >> 3] >> (end & 7) & 1
            if length:
                starts.append(at)
                taken.append(i)
                at, before, longest = end, i, LONGEST
            else:  # stuck: mark the position, give up the piece before it for a shorter one
                failed[at >> 3] |= 1 << (at & 7)
                longest = at - starts[-1] - 1
                at = starts.pop()
                taken.pop()
                before = taken[-1] if taken else -1
        ids: list[int] = []
        for start, i in zip(starts, taken, strict=True):
            if i >= 0:
                ids.append(i)
            else:
                ids.extend(self._single(word[start]))
        return ids

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.encode_word(word)).tobytes()
        self.misses += 1
        if len(self) < CACHED_WORDS:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed int32 ids of a text."""
        if not text:
            return b""
        if self.misses > 8 * CACHED_WORDS:  # the texts may have moved on to other words
            self.clear()
            self.misses = 0
        return b"".join(map(self.__getitem__, UNIT.findall(MARK + text.replace(" ", MARK))))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space that encoding puts first is dropped again."""
        data = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        if first is not None and self.text[first].startswith(MARK):
            data = data[1:]
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    """The worker's codec for a model file."""
    return PieceCodec(model_path)


def tokenize_documents(spark: SparkSession, docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, token ids and the text they decode to, for every row of ``docs``."""
    ship_package(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_path)
        for batch in batches:
            for part in (batch.slice(k, BATCH_ROWS) for k in range(0, batch.num_rows, BATCH_ROWS)):
                packed = [pieces.encode(t) for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                decoded = pa.array([pieces.decode(x) for x in ids.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {kind}, ids array<int>, decoded string")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Token counts, with SHA-256 digests of the ids and of the decoded text."""
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k BPE model in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(tokenize_documents(spark, docs, model))
