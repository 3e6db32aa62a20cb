"""Byte-level BPE token ids of texts, and texts of token ids, with a model made from the vocabulary alone.

A vocabulary lists tokens, each a string of bytes, by rank. It becomes a sentencepiece BPE model without training:
each byte is written as one character, each token is a piece, and a piece's score is its negative rank, so pairs
merge in the order of their ranks. Texts are split by :data:`~rillflow.llm.packing.PARTS` first and pairs merge
inside the parts, as tiktoken does it; its ids come out.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.common import ready, table, text_slices, whole_row, with_results
from rillflow.llm.packing import PARTS, vocabulary

#: Pieces of text whose ids a task remembers before it starts anew, and the longest that it remembers.
REMEMBERED, LONG = 300_000, 64

#: White space for Arrow's patterns, and the single spaces where a text may be cut.
_SPACE, _BETWEEN = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]", re.compile(r"(?<=\S) (?=\S)")

#: Characters that stand for the bytes 0 to 255. None is white space or changed by normalisation.
BYTES = "".join(map(chr, range(0x4E00, 0x4F00)))
_AS_PIECE = str.maketrans({chr(n): c for n, c in enumerate(BYTES)})


def tokens_by_rank(ranks: str) -> list[bytes]:
    """The tokens of a vocabulary file, which has a token in base 64 and its rank in each line."""
    found = {int(rank): base64.b64decode(token) for token, rank in map(str.split, ranks.splitlines())}
    if sorted(found) != list(range(len(found))):
        raise ValueError("the ranks of a vocabulary must be 0, 1, 2 and so on")
    return [found[n] for n in range(len(found))]


def _piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_PIECE)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``; one more id is unknown."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_piece(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    same = model.normalizer_spec
    same.name, same.add_dummy_prefix, same.remove_extra_whitespaces, same.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


def _ranges(characters: set[str]) -> str:
    """``characters`` as the inside of a character class."""
    codes = np.array(sorted(map(ord, characters)), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(codes) > 1) + 1
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in np.split(codes, cuts) if len(run))


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and numbers of Unicode that the ``regex`` module knows and tiktoken doesn't know yet."""
    import regex
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([n]): n for n in range(256)}
    newer: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        newer |= set(regex.findall(kind, every)) - set(bytes(known).decode())
    return _ranges(newer)


class PairEncoder:
    """Ids of texts, each text's as the bytes of little-endian unsigned 32-bit numbers.

    No part of a text reaches across a single space between two other characters; the space belongs to what follows.
    So texts are cut there, and each distinct piece is encoded once.
    """

    def __init__(self, tokens: list[bytes], model: bytes, newer: str):
        import regex
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A part that is a token has its rank as id, also if merging bytes leads elsewhere.
        merged = self.model.encode([_piece(token) for token in tokens], num_threads=1)
        self.fixed = {_piece(token): [rank] for rank, (token, ids) in enumerate(zip(tokens, merged)) if ids != [rank]}
        self.parts = regex.compile(PARTS)
        self.newer, self.careful = newer and f"[{newer}]", self.parts
        if newer:
            letter, number = (rf"[\p{{{kind}}}--[{newer}]]" for kind in "LN")
            other = r"[^\s\p{L}\p{N}]"
            careful = PARTS.replace(other, rf"(?:{other}|[{newer}])").replace(r" ?\p{L}", " ?" + letter)
            self.careful = regex.compile(careful.replace(r" ?\p{N}", " ?" + number), regex.VERSION1)
        self.split = self.parts.findall
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``parts`` after one another, and where each part's ids end, from 0 on."""
        place = dict(zip(dict.fromkeys(parts), count()))
        text = "\udcff".join(place).encode("utf-8", "surrogateescape")  # UTF-8 has no byte 255
        pieces = (np.frombuffer(text, np.uint8).astype("<u2") + ord(BYTES[0])).tobytes().decode("utf-16-le").split(BYTES[255])
        found = self.model.encode(pieces, num_threads=1)
        if self.fixed:
            found = [self.fixed.get(piece, ids) for piece, ids in zip(pieces, found)]
        flat = np.fromiter(chain.from_iterable(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        codes = np.fromiter(map(place.__getitem__, parts), np.int64, len(parts))
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        return flat[np.arange(ends[-1]) + np.repeat(shift, sizes[codes])], ends

    def _joined(self, parts: list[str], sizes) -> list[bytes]:
        """The ids of ``parts``, joined for as many parts at a time as ``sizes`` says."""
        ids, ends = self._ids(parts)
        data, cuts = ids.tobytes(), (4 * ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _each(self, pieces: list[str]) -> list[bytes]:
        """Ids of any ``pieces``, split one by one."""
        parts = [self.split(piece) for piece in pieces]
        return self._joined(list(chain.from_iterable(parts)), [len(own) for own in parts]) if any(parts) else [b""] * len(parts)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of ``pieces``, each with a space before it."""
        closed = [piece for piece in pieces if not piece[-1].isspace()]
        if closed:  # these can be split as one text
            parts = self.split(" " + " ".join(closed))
            upto = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
            last = np.searchsorted(upto, np.cumsum(np.fromiter(map(len, closed), np.int64, len(closed)) + 1)) + 1
            self.known.update(zip(closed, self._joined(parts, np.diff(last, prepend=0))))
        if len(closed) < len(pieces):
            others = [piece for piece in pieces if piece[-1].isspace()]
            self.known.update(zip(others, self._each([" " + piece for piece in others])))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        newer = self.newer and pc.any(pc.match_substring_regex(texts, self.newer)).as_py()
        self.split = (self.careful if newer else self.parts).findall
        plain = pc.invert(pc.match_substring_regex(texts, f"{_SPACE} | {_SPACE}|^ | $")).to_pylist()
        cut = [text.split(" ") if easy else _BETWEEN.split(text) for text, easy in zip(texts.to_pylist(), plain)]
        heads = self._each([pieces[0] for pieces in cut])
        for pieces in cut:
            pieces[0] = ""  # no space is before it
        new = list(set().union(*cut) - self.known.keys())
        self._learn(new)
        out = [head + b"".join(map(self.known.__getitem__, pieces)) for head, pieces in zip(heads, cut)]
        for piece in new:
            if len(piece) > LONG:
                del self.known[piece]
        return out


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` in a binary column ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``ranks`` is the content of a vocabulary file. There are no
    special tokens: their names in a text are encoded like other words. Null and empty texts have no ids, an empty
    binary. All rows and columns stay, repeated rows too; a column that is called ``ids`` is replaced.
    """
    ready(docs.sparkSession)
    tokens = tokens_by_rank(ranks)
    model, newer = sentencepiece_model(tokens), newer_characters()
    carried = docs.select(whole_row(docs, but="text"), "text")

    def encode(batches):
        encoder = PairEncoder(tokens, model, newer)
        for batch in text_slices(batches, 2 << 20):
            ids = encoder.encode(pc.fill_null(batch["text"], ""))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(ids, pa.binary())], ["row", "text", "ids"])

    schema = T.StructType([*carried.schema, T.StructField("ids", T.BinaryType())])
    return with_results(carried.mapInArrow(encode, schema), "text", "ids", order=docs.columns)


def decode_ids(rows: DataFrame, ranks: str) -> DataFrame:
    """``rows`` with the bytes that the token ids in ``ids`` stand for, in a binary column ``decoded``.

    The bytes are valid UTF-8 if the ids are those of a whole text. Null ``ids`` count as none and give an empty
    binary; an id that the vocabulary lacks is an error. All rows and columns stay; a column that is called
    ``decoded`` is replaced.
    """
    ready(rows.sparkSession)
    tokens = tokens_by_rank(ranks)
    carried = rows.select(whole_row(rows, but="ids"), "ids")

    def decode(batches):
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["ids"], pa.array(texts, pa.binary())], ["row", "ids", "decoded"])

    schema = T.StructType([*carried.schema, T.StructField("decoded", T.BinaryType())])
    return with_results(carried.mapInArrow(decode, schema), "ids", "decoded", order=rows.columns)


def round_trips(docs: DataFrame, ranks: str) -> DataFrame:
    """Number and digest of the ids of every text of ``docs``, and the digest of what they decode to."""
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the multilingual vocabulary and decoded again."""
    return round_trips(table(spark, folder, "documents"), vocabulary(name="byte_bpe_multi_50k.tiktoken"))
