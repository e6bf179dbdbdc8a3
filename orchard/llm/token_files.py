"""Compressed files of token ids, written in document order and decoded in parallel.

A file covers a range of document ids. Its token ids are coded by a range asymmetric numeral
system (rANS) with one static frequency table per file, shared by all of its blocks. A block
interleaves ``LANES`` coders, so that each step codes a row of ids at once, and decodes on
its own: it holds its documents' lengths, the final states and a checksum. Checkpoints
inside a block keep the states and the place in the stream at regular steps, for readers
that start midway.

The files are Parquet files with a row per block, so that Spark writes and commits them on
any store that it can reach, also when executors are lost.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orchard.llm.common import slices
from orchard.session import scratch_path
from orchard.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
LANES = 1024
#: Stands for a null id in the files.
NO_ID = -1 << 63
#: Steps between checkpoints; ids per block; text characters per file (about).
CHECKPOINT_STEPS = 256
BLOCK_IDS = 1 << 20
FILE_CHARS = 24_000_000
#: Ids that a task holds before it closes a file.
FILE_IDS = 16_000_000
#: Frequencies of a table sum up to two to this power.
SCALE_BITS = 18
LOWEST = np.uint64(1 << 31)
#: Words that a Python worker remembers (some 200 MB); beyond that it starts anew.
REMEMBERED = 900_000

BLOCK_SCHEMA = ("file string, first_doc long, block int, symbols binary, frequencies binary, doc_ids binary, "
                "lengths binary, states binary, stream binary, checkpoints binary, checksum long")


#: Signs between a letter and white space. They never merge with the letters before them.
ENDING = re.compile(r"(?<=[a-zA-ZÀ-ÖØ-öø-ÿ])([!-&(-/:-=?@[-^`{}~]+)(?=[ \n]|\Z)")
LETTERS = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """Encodes texts with the tokenizers library, word by word and remembered.

    The vocabulary drops white space and parts letters from signs before it merges anything,
    so a text's ids are those of its words and signs, one after the other. It also
    lower-cases, which is done here for plain ASCII texts so that there are fewer words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        for part in slices(texts):
            split = [ENDING.sub(r" \1", text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
                     for text in part]
            words = set(chain.from_iterable(split))
            if len(self.words) + len(words) > REMEMBERED:
                self.words.clear()
            self.learn([word for word in words if word not in self.words])
            own = {word: self.words[word] for word in words}  # a small table is faster to look up in
            for text in split:
                yield b"".join(map(own.__getitem__, text))

    def learn(self, words: list[str]) -> None:
        """Encode new words, those of letters many at a time: each of their ids tells if it ends a word."""
        plain = [word for word in words if LETTERS.fullmatch(word)]
        groups = list(batched(plain, 256))
        rest = [word for word in words if not LETTERS.fullmatch(word)]
        for group, coded in zip(groups, self.library.encode_batch_fast([" ".join(g) for g in groups],
                                                                       add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(ends) == len(group):
                raw = ids.tobytes()
                self.words.update(zip(group, (raw[a:b] for a, b in zip([0, *ends], ends))))
            else:  # a vocabulary without marks at word ends
                rest += group
        for word, coded in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False)):
            self.words[word] = array("I", coded.ids).tobytes()


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(definition: str) -> WordTokenizer:
    """This Python worker's tokenizer, kept from task to task with its words."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


class FrequencyTable:
    """Symbols of a file with frequencies of at least one that sum up to the scale."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols, frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        scale = 1 << SCALE_BITS
        if len(symbols) > scale // 2:
            raise ValueError("more distinct ids than the frequency table can tell apart")
        shares = np.maximum(1, counts * (scale - len(symbols)) // max(1, counts.sum()))
        if len(shares):
            shares[np.argmax(shares)] += scale - shares.sum()
        return cls(symbols.astype("<u4"), shares)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Final states, the stream of 32-bit words and the checkpoints of a block.

        Ids are laid out in rows of ``LANES`` and coded from the last row to the first, so
        that a decoder reads forwards. The last row is filled up with the first symbol.
        """
        rows = -(-len(ids) // LANES)
        at = np.zeros(rows * LANES, np.int64)
        place = np.zeros(int(self.symbols[-1]) + 1, np.int64)
        place[self.symbols] = np.arange(len(self.symbols))
        at[:len(ids)] = place[ids]
        at = at.reshape(rows, LANES)
        bits, limit = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
        states = np.full(LANES, LOWEST, np.uint64)
        words, size, checkpoints = [], 0, []
        for row in range(rows - 1, -1, -1):
            frequency, start = self.frequencies[at[row]], self.starts[at[row]]
            full = states >= frequency << limit
            if full.any():
                words.append((states[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
                size += len(words[-1])
                states[full] >>= np.uint64(32)
            whole = states // frequency
            states = (whole << bits) + (states - whole * frequency) + start
            if row and row % CHECKPOINT_STEPS == 0:
                checkpoints.append(np.append(states, np.uint64(size)))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        for point in checkpoints:  # words still to come become words already read
            point[-1] = np.uint64(size) - point[-1]
        return states, stream, np.array(checkpoints[::-1], np.uint64).reshape(-1, LANES + 1)

    def decode(self, states: np.ndarray, stream: np.ndarray, n_ids: int, position: int = 0) -> np.ndarray:
        """The next ``n_ids`` ids from the given states and place in the stream."""
        slots = np.repeat(np.arange(len(self.symbols)), self.frequencies.astype(np.int64))
        rows = -(-n_ids // LANES)
        out = np.empty((rows, LANES), np.int64)
        states, bits, mask = states.copy(), np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for row in range(rows):
            slot = states & mask
            at = out[row] = slots[slot.astype(np.int64)]
            states = self.frequencies[at] * (states >> bits) + slot - self.starts[at]
            low = np.flatnonzero(states < LOWEST)
            if len(low):
                states[low] = states[low] << np.uint64(32) | stream[position:position + len(low)]
                position += len(low)
        return self.symbols[out.reshape(-1)[:n_ids]]


def code_file(doc_ids: list[int], coded: list[bytes]) -> Iterator[tuple]:
    """Rows of one file for its documents' ids, in order; the first row holds the table."""
    ids = np.frombuffer(b"".join(coded), "<u4")
    table = FrequencyTable.of(ids)
    lengths = np.array([len(x) // 4 for x in coded], np.int64)
    ends = np.cumsum(lengths)
    name = uuid.uuid4().hex
    first, block = 0, 0
    while first < len(doc_ids):
        begin = int(ends[first] - lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_IDS, "right")))
        own = ids[begin:int(ends[last - 1])]
        states, stream, checkpoints = table.encode(own)
        head = (table.symbols.tobytes(), table.frequencies.astype("<u4").tobytes()) if not block else (b"", b"")
        yield (name, doc_ids[0], block, *head, np.array(doc_ids[first:last], "<i8").tobytes(),
               lengths[first:last].astype("<u4").tobytes(), states.tobytes(), stream.tobytes(),
               zlib.compress(checkpoints.tobytes(), 1), zlib.crc32(own.tobytes()))
        first, block = last, block + 1


def block_frame(doc_ids: list[int], coded: list[bytes]) -> pd.DataFrame:
    return pd.DataFrame(code_file(doc_ids, coded), columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])


def decode_block(row, table: FrequencyTable, from_step: int = 0) -> np.ndarray:
    """Ids of a block, from its start or from the checkpoint at a step.

    A whole block is held against its checksum.
    """
    n_ids = int(np.frombuffer(row.lengths, "<u4").sum(dtype=np.int64))
    stream = np.frombuffer(row.stream, "<u4")
    if from_step:
        points = np.frombuffer(zlib.decompress(row.checkpoints), np.uint64).reshape(-1, LANES + 1)
        point = points[from_step // CHECKPOINT_STEPS - 1]
        return table.decode(point[:-1], stream, n_ids - from_step * LANES, int(point[-1]))
    ids = table.decode(np.frombuffer(row.states, np.uint64), stream, n_ids)
    if zlib.crc32(ids.tobytes()) != row.checksum:
        raise ValueError(f"checksum of block {row.block} of the file from document {row.first_doc} differs")
    return ids


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of all documents, each with ``end_id`` after it, in order of id.

    Null and empty texts have the end id alone. Rows that repeat an id stay apart, in no
    fixed order; those without an id come first. An empty table gives an empty folder of files.
    """
    size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    files = max(int(size // FILE_CHARS) + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    end = np.array([end_id], "<u4").tobytes()

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(definition)
        doc_ids, coded, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), own.encode(batch["text"].fillna("").tolist())):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                size += len(ids)
                if size >= 4 * FILE_IDS:  # a range of more text than expected makes several files
                    yield block_frame(doc_ids, coded)
                    doc_ids, coded, size = [], [], 0
        if doc_ids:
            yield block_frame(doc_ids, coded)

    (docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(code, BLOCK_SCHEMA).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers). Blocks are decoded in parallel."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    @F.pandas_udf("long")
    def total(lengths: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(x, "<u4").sum(dtype=np.int64)) for x in lengths], dtype="int64")

    # a row of three numbers per block of a million ids: small enough for one task to add up
    starts = (blocks.select("file", "first_doc", "block", total("lengths").alias("n_ids"))
              .withColumn("start", F.coalesce(F.sum("n_ids").over(
                  Window.orderBy("first_doc", "file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    tables = (blocks.where("block = 0")
              .select("file", F.col("symbols").alias("all_symbols"), F.col("frequencies").alias("all_frequencies")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                table = FrequencyTable(np.frombuffer(row.all_symbols, "<u4"), np.frombuffer(row.all_frequencies, "<u4"))
                raw = decode_block(row, table).tobytes()
                lengths = np.frombuffer(row.lengths, "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, "<i8"), "start": row.start + ends - lengths,
                    "n_tokens": lengths, "ids": [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]})

    return (blocks.drop("symbols", "frequencies").join(starts.drop("n_ids", "first_doc"), ["file", "block"])
            .join(tables, "file").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def corpus_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files and describe what is read back from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, definition)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
