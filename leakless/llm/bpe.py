"""Byte-level BPE encoding and decoding on a sentencepiece model built from a rank file.

Every byte is mapped to one printable character, each vocabulary entry becomes a piece scored
by its negative rank, and normalisation is the identity. Merging the best-scored neighbours is
then merging the lowest rank, so pre-tokens get the ids of the rank file.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import sentencepiece_model_pb2 as model_format

from leakless.llm.common import read_table, row_function

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How a text is cut into pre-tokens; no merge crosses their borders.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space with the run of other characters after it. A pre-token never goes on from another character
#: into white space, so each stretch consists of whole pre-tokens. (U+001C to U+001F aren't white space here.)
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Stretches whose ids a task remembers before it starts afresh, and the longest one it remembers.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 40
#: One character for each byte, all of them letters or symbols that no normalisation touches.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
_TO_CHARS = {b: c for b, c in enumerate(BYTE_CHARS)}


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries of a rank file in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    entries = sorted((int(rank), base64.b64decode(entry)) for entry, rank in pairs)
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [entry for _, entry in entries]


def mapped(data: bytes) -> str:
    """Bytes as the characters that stand for them."""
    return data.decode("latin-1").translate(_TO_CHARS)


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def build_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of the vocabulary; piece 0 is the unknown piece, rank r is piece r + 1."""
    model = model_format.ModelProto()
    model.pieces.add(piece="<unk>", score=0.0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    for rank, entry in enumerate(vocabulary):
        model.pieces.add(piece=mapped(entry), score=-float(rank))
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(vocabulary) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self._packed = [rank.to_bytes(4, "little") for rank in range(len(vocabulary))]
        self._whole = dict(zip(vocabulary, self._packed, strict=True))
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=build_model(vocabulary))
        self._known: dict[str, bytes] = {}

    def encode_stretches(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of each stretch. A pre-token that is a vocabulary entry keeps its own id, without merging."""
        new = set(stretches).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, set(stretches)
        if new:
            tokens = {s: [s] if s[s[0] == " ":].isalpha() else PRE_TOKEN.findall(s) for s in new}
            rest = [t for t in {t for found in tokens.values() for t in found} if _bytes(t) not in self._whole]
            merged = self._pieces.encode([mapped(_bytes(t)) for t in rest], out_type=int, num_threads=1) if rest else []
            ids = {t: b"".join([self._packed[i - 1] for i in found]) for t, found in zip(rest, merged, strict=True)}
            for stretch, found in tokens.items():
                self._known[stretch] = b"".join([ids[t] if t in ids else self._whole[_bytes(t)] for t in found])
        out = [self._known[s] for s in stretches]
        for stretch in new:
            if len(stretch) > LONGEST_REMEMBERED:
                del self._known[stretch]
        return out

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; a null text is empty."""
        return b"".join(self.encode_stretches(STRETCH.findall(text or "")))

    def decode(self, packed: bytes) -> bytes:
        """UTF-8 bytes of packed ids."""
        return b"".join([self.vocabulary[i] for i in memoryview(packed).cast("I")])


@lru_cache(maxsize=2)
def codec(entries: tuple[bytes, ...]) -> Codec:
    """One codec per Python worker and vocabulary."""
    return Codec(list(entries))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text", decode: bool = False) -> DataFrame:
    """Every column of ``docs`` plus ``tokens``: struct of ``n_tokens``, packed ``ids`` and, on request, ``decoded`` bytes.

    The rank file is read once, on the Spark driver, from ``tokenizer_dir`` (default: the environment's
    ``TOKENIZER_DIR``) and broadcast; its size is fixed. A null text is encoded like an empty one. A column
    named ``tokens`` is replaced.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    sent = spark.sparkContext.broadcast(tuple(read_ranks(os.path.join(folder, RANK_FILE))))

    def start():
        own = codec(sent.value)

        def work(text):
            ids = own.encode(text)
            return (len(ids) // 4, ids, own.decode(ids)) if decode else (len(ids) // 4, ids)

        return work

    returns = "n_tokens long, ids binary" + ", decoded binary" * decode
    return docs.withColumn("tokens", row_function(start, returns)(F.col(text_col)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_texts(docs, decode=True)
    return coded.select("doc_id", "tokens.n_tokens", F.sha2(F.col("tokens.ids").cast(BinaryType()), 256).alias("ids_sha256"),
                        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
