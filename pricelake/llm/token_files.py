"""Token ids of documents as flat binary files for training.

A dataset is a folder of parts.  Part files hold, in document order:

* ``<part>.tokens``: token ids as little-endian unsigned integers of 16 bits,
  or of 32 bits if the vocabulary needs them, without any header;
* ``<part>.offsets``: for each document, the number of the part's ids before
  it, and at last the part's total, as unsigned 64-bit integers;
* ``<part>.docs``: the documents' ids as signed 64-bit integers.

The manifest, a small Parquet table beside them, has a row for each part with
its base: the number of ids in all parts before it.  Base plus offset is a
document's place in the whole dataset.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Texts encoded at once, in characters: bounds a task's memory.
CHUNK_CHARS = 2_000_000
# Stands for a missing document id in the files.
NO_ID = -(2**63)
MANIFEST_SCHEMA = "part long, name string, n_docs long, n_tokens long, dtype string"


# White space as Unicode has it, and the pieces that byte-level BPE codes apart
# from one another: a run of letters up to a mark or white space, any other run
# without white space, each with a space before it, and white space up to there.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS, _MARKS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", "-,.!?;:#$%&*|<>"
_PIECES = re.compile(f" ?[{_LETTERS}]++(?=[{_MARKS}{_SPACE}]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BLANK = re.compile(f"[{_SPACE}]")
# Pieces whose ids a worker remembers.
KNOWN_PIECES = 500_000


class Coder:
    """Codes texts with a tokenizer of the tokenizers library.

    If its rules keep pieces of text apart, as byte-level BPE does, each
    distinct piece is coded once; else whole texts are coded.  Tokens that the
    tokenizer takes as they stand, such as an end mark written out, part a text
    before anything else.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and not rules.get("normalizer"))
        added = rules.get("added_tokens") or []
        self.by_piece &= not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        whole = sorted((t["content"] for t in added), key=len, reverse=True)
        self.whole = re.compile(f"({'|'.join(map(re.escape, whole))})") if whole else None
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        # A token of byte-level BPE is written with one character for each byte.
        self.n_bytes = np.zeros(self.size, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str], dtype: str) -> list[np.ndarray]:
        return [np.array(e.ids, dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str], dtype: str) -> None:
        """Code new pieces as the lines of one text, then part their ids."""
        blank = [p for p in pieces if _BLANK.match(p[-1])]
        self.known.update(zip(blank, (ids.tobytes() for ids in self._ids(blank, dtype))))
        words = [p for p in pieces if not _BLANK.match(p[-1])]
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            ids = self._ids(["\n" + "\n".join(part)], dtype)[0]
            lines = np.cumsum([len(p.encode("utf-8")) + 1 for p in part])
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), lines) + 1
            for piece, start, end in zip(part, [0, *ends], ends):
                self.known[piece] = ids[start + 1:end].tobytes()

    def _pieces(self, text: str, dtype: str) -> list[str]:
        parts = self.whole.split(text) if self.whole else [text]
        if len(parts) == 1:
            return _PIECES.findall(text)
        pieces = []
        for part, token in zip(parts[::2], [*parts[1::2], ""]):
            pieces += _PIECES.findall(part)
            if token:
                self.known.setdefault(token, self._ids([token], dtype)[0].tobytes())
                pieces.append(token)
        return pieces

    def code(self, texts: list[str], dtype: str) -> list[bytes]:
        """The ids of each text as flat numbers."""
        if not self.by_piece:
            return [ids.tobytes() for ids in self._ids(texts, dtype)]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        pieces = [self._pieces(t, dtype) for t in texts]
        self._learn(list({p for own in pieces for p in own if p not in self.known}), dtype)
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]


@lru_cache(maxsize=2)
def _coder(definition: str, dtype: str) -> Coder:
    """One for each worker and number type, with all the pieces that it knows."""
    return Coder(definition)


def _chunks(ids: pd.Series, texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Documents in runs of about ``CHUNK_CHARS`` characters."""
    chunk: tuple[list[int], list[str]] = ([], [])
    size = 0
    for doc, text in zip(ids, texts):
        chunk[0].append(NO_ID if pd.isna(doc) else int(doc))
        chunk[1].append(text or "")
        size += len(chunk[1][-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = ([], []), 0
    if chunk[0]:
        yield chunk


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the dataset in ascending id order;
    returns the manifest with each part's ``base``.

    ``end_id`` is appended to each document.  Null texts are empty, a null id
    comes first, repeated rows are written each, in the order of their texts,
    and other columns are ignored.  An empty table gives an empty manifest.
    ``folder`` is new and lies on storage that all executors reach.

    Each task writes files of its own name, and the manifest lists only those
    of tasks that succeeded, so a lost executor or a second attempt leaves at
    most files that nothing refers to.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    largest = max(Coder(definition.value).size - 1, end_id)
    dtype = "<u2" if largest < 2**16 else "<u4"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder, end = _coder(definition.value, dtype), np.array([end_id], dtype).tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = n_tokens = 0
        store.create_dir(path)
        with (store.open_output_stream(f"{path}/{name}.tokens") as tokens,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.docs") as names):
            for batch in batches:
                for ids, texts in _chunks(batch["id"], batch["text"]):
                    coded = [c + end for c in coder.code(texts, dtype)]
                    lengths = np.array([len(c) // len(end) for c in coded])
                    ends = n_tokens + np.cumsum(lengths)
                    tokens.write(b"".join(coded))
                    offsets.write((ends - lengths).astype("<u8").tobytes())
                    names.write(np.array(ids, "<i8").tobytes())
                    n_docs, n_tokens = n_docs + len(ids), int(ends[-1])
            offsets.write(np.array([n_tokens], "<u8").tobytes())
        yield pd.DataFrame({"part": [part], "name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens],
                            "dtype": [dtype]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                   .repartitionByRange(F.col("id").asc_nulls_first())
                   .sortWithinPartitions(F.col("id").asc_nulls_first(), "text"))
    ordered.mapInPandas(write, MANIFEST_SCHEMA).where("n_docs > 0").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The parts in order, each with its ``base``: a prefix sum over one short
    row for each part."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the file system is local or
    mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as the files have it: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its
    ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.itertuples():
                tokens = _mapped(store, f"{path}/{part.name}.tokens", part.dtype)
                offsets = _mapped(store, f"{path}/{part.name}.offsets", "<u8").astype(np.int64)
                docs = np.array(_mapped(store, f"{path}/{part.name}.docs", "<i8"))
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pd.DataFrame({"doc_id": pd.Series(docs, dtype="Int64").mask(docs == NO_ID),
                                    "start": part.base + offsets[:-1], "n_tokens": np.diff(offsets),
                                    "ids_crc32": np.array(sums, np.int64)})

    manifest = read_manifest(spark, folder)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.repartitionByRange(tasks, "part")
                    .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
