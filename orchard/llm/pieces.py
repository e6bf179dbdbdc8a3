"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A word starts as single characters. An agenda holds every adjacent pair whose union is a
piece of the vocabulary, best score first and leftmost among equals; the top pair is merged
and its new neighbours join the agenda, until none is left. Characters outside the
vocabulary become UTF-8 byte pieces. The agendas of all new words of a batch advance side by
side in arrays, a pair of every word at a time; very long words have a heap of their own.

No piece of such a vocabulary crosses the start of a word, so words are encoded one by one
and remembered. The words that an Arrow batch adds are checked against the sentencepiece
library, whose ids win if the two should ever differ.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.llm.common import slices
from orchard.session import text_batches
from orchard.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words that a Python worker remembers (some 120 MB); beyond that it starts anew.
REMEMBERED = 500_000
#: Words of more characters have an agenda of their own.
LONG_WORD = 60
#: The cost of a pair that is no piece.
NO_PIECE = 1 << 30


class PieceCodec:
    """Encodes texts to piece ids and back. Ids travel as decimal text, joined by commas."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        plain = [i for i in range(size)
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = {i: sp.id_to_piece(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces.values()):
            raise ValueError("pieces of this vocabulary cross word starts")
        self.ids = {piece: str(i) for i, piece in pieces.items()}
        self.cost = {piece: -sp.get_score(i) for i, piece in pieces.items()}
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): str(i) for i in range(size) if sp.is_byte(i)}
        self.surface = {str(i): piece.replace(SPACE, " ").encode() for i, piece in pieces.items()}
        self.surface |= {i: bytes([value]) for value, i in self.bytes.items()}
        self.words: dict[str, str] = {}
        self.index_pairs({piece: i for i, piece in pieces.items()})

    def index_pairs(self, ids: dict[str, int]) -> None:
        """Arrays of all pairs of pieces that make up a piece, sorted for look-ups."""
        rank = {cost: i for i, cost in enumerate(sorted(set(self.cost.values())))}
        self.of_char = -1 - np.arange(0x110000)  # a character without a piece
        pairs = []
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    pairs.append((ids[piece[:cut]] << 32 | ids[piece[cut:]], rank[self.cost[piece]], i))
        self.pairs, self.pair_cost, self.pair_piece = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()

    def look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and piece of the pairs that start at the positions ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        fits = (self.pairs[found] == key) & (left >= 0) & (right >= 0) & (word[at] == word[after]) & (after > at)
        return np.where(fits, self.pair_cost[found], NO_PIECE), self.pair_piece[found]

    def merge_all(self, words: list[str]) -> list[str]:
        """Ids of many words, each with the one space that precedes it."""
        text = SPACE + SPACE.join(words).replace(" ", SPACE)
        symbols = self.of_char[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
        cost, piece = self.look_up(symbols, word, np.arange(len(symbols)))
        ended = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            top = np.minimum.reduceat(cost << 32 | np.arange(len(symbols)), starts)
            live = top < NO_PIECE << 32
            if live.mean() < 0.7:  # words whose agenda is empty leave the arrays
                stays = np.repeat(live, np.diff(starts, append=len(symbols)))
                ended.append((word[~stays], symbols[~stays]))
                symbols, word, cost, piece = symbols[stays], word[stays], cost[stays], piece[stays]
                continue
            at = top[live] & 0xFFFFFFFF
            symbols[at] = piece[at]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, word, cost, piece = symbols[kept], word[kept], cost[kept], piece[kept]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            cost[changed], piece[changed] = self.look_up(symbols, word, changed)
        word, symbols = (np.concatenate(x) for x in zip(*ended))
        order = np.argsort(word, kind="stable")
        shown = [str(s) if s >= 0 else self.byte_ids(chr(-1 - s)) for s in symbols[order].tolist()]
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [",".join(shown[a:b]) for a, b in zip([0, *ends], ends)]

    def byte_ids(self, text: str) -> str:
        return ",".join(self.bytes[b] for b in text.encode())

    def merge(self, text: str) -> list[str]:
        """The pieces of one word by the agenda of pairs."""
        cost = self.cost
        symbols: list[str] = list(text)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        end = len(symbols)
        agenda = []
        for i in range(end - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right == end or symbols[left] + symbols[right] != pair:
                continue  # a merge since then has used up one side
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right != end:
                before[right] = left
                joined = pair + symbols[right]
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], left, joined))
            if (first := before[left]) >= 0:
                joined = symbols[first] + pair
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], first, joined))
        return [s for s in symbols if s]

    def encode_word(self, word: str) -> str:
        """Ids of ``word`` with the one space that precedes it."""
        pieces = self.merge(SPACE + word.replace(" ", SPACE))
        return ",".join(self.ids[x] if x in self.ids else self.byte_ids(x) for x in pieces)

    def learn(self, words: list[str]) -> None:
        """Encode new words, checked against the library in one call."""
        short = [w for w in words if 0 < len(w) <= LONG_WORD]
        long = [w for w in words if len(w) > LONG_WORD]
        own = (self.merge_all(short) if short else []) + [self.encode_word(w) for w in long]
        for word, ids, checked in zip(short + long, own, self.library.encode(short + long, num_threads=1)):
            if ids != str(checked)[1:-1].replace(" ", ""):
                raise ValueError(f"the library encodes {word!r} as {checked}, not as {ids}")
            self.words[word] = ids
        if "" in words:  # a space that ends a text
            self.words[""] = self.encode_word("")

    def encode(self, texts: list[str]) -> Iterator[str]:
        for part in slices(texts):
            split = [split_words(text) for text in part]
            words = set(chain.from_iterable(split))
            if len(self.words) + len(words) > REMEMBERED:
                self.words.clear()
            self.learn([word for word in words if word not in self.words])
            own = {word: self.words[word] for word in words}  # a small table is faster to look up in
            for text in split:
                yield ",".join(map(own.__getitem__, text))

    def decode(self, ids: str) -> str:
        """The text of ids; the space before the first word goes."""
        if not ids:
            return ""
        text = b"".join(map(self.surface.__getitem__, ids.split(",")))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def split_words(text: str) -> list[str]:
    """Words that follow one space each; further spaces lead the next word."""
    if not text:
        return []
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [part[1:] for part in re.findall(r" +[^ ]*", " " + text)]


_codecs: dict[str, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """This Python worker's codec of a model, kept from task to task with its words."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text, and the text decoded from them.

    Returns one row per input row: the id column, ``ids`` (decimal, joined by commas) and
    ``decoded``. A null or empty text has no ids and decodes to an empty text. Repeated
    rows, repeated ids and further columns are left as they are; the latter are not returned.
    """
    @F.pandas_udf("ids string, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for texts in batches:
            for part in slices(texts.fillna("").tolist()):
                ids = list(own.encode(part))
                yield pd.DataFrame({"ids": ids, "decoded": [own.decode(x) for x in ids]})

    coded = text_batches(docs).select(F.col(id_col), code(F.col(text_col)).alias("coded"))
    return coded.select(id_col, "coded.ids", "coded.decoded")


def read_model(tokenizer_dir: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A vocabulary file (below a megabyte); the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of pieces per document, and digests of its ids and of the decoded text."""
    coded = encode_pieces(docs, read_model(tokenizer_dir))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(F.length("ids") - F.length(F.replace("ids", F.lit(","))) + 1)
    return coded.select("doc_id", n_tokens.cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; see :func:`piece_digests`."""
    return piece_digests(read_table(spark, folder, "documents"))
