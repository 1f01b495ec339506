"""Token ids in flat binary files that training jobs map into memory.

A data set is a folder of shards. Each shard has

* ``NAME.ids``: the token ids of its documents, end to end, as little-endian
  unsigned 16-bit integers, or 32-bit ones for vocabularies over 65,536;
* ``NAME.offsets``: 64-bit integers: where each document starts in the shard,
  and the end of the last one;
* ``NAME.docs``: the 64-bit document ids.

Shards follow one another in ascending document id. A table of shards (the
manifest) gives each one's first document and first token in the whole data
set: the running sums of the shards before it.

A task writes files under names of its own and reports them in its result, so
the manifest lists only the files of tasks that succeeded; what a lost or
repeated task leaves behind is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchlearn.llm.words import WordCache, chunks, text_slices
from patchlearn.session import table_path, write_table

READ_TOKENS = 4_000_000
# New words that go to the library in one text.
JOINED_WORDS = 1_000
# Names that Spark gives to file systems which Arrow knows by others.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "dbfs": "file"}
# Words whose ids a worker process keeps, about 200 bytes each: the library is slow on single words.
ENCODED_WORDS = 1_200_000


class LibraryEncoder:
    """The tokenizers library, asked once for each distinct word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # Special tokens are cut out before anything else is done to a text.
        special = self.tokenizer.get_added_tokens_decoder()
        self.border, self.border_text = next(
            ((i, t.content) for i, t in special.items() if t.special and not (t.lstrip or t.rstrip or t.single_word)), (None, ""))
        self.words = WordCache(self._encode_word, ENCODED_WORDS)

    def _encode_word(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.width).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. A call costs more than a word, so many go in one text with a special token between."""
        if self.border is None or len(words) < 2:
            return list(map(self._encode_word, words))
        # The fast call leaves out the places of the tokens, which aren't needed.
        [joined] = self.tokenizer.encode_batch_fast([self.border_text.join(words)], add_special_tokens=False)
        ids = np.array(joined.ids, self.width)
        borders = (np.flatnonzero(ids == self.border) * ids.itemsize).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(b + ids.itemsize for b in borders)], [*borders, len(data)])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. Words not seen lately go to the library together."""
        split = [chunks(t or "") for t in texts]
        new = [w for w in set().union(*split) if w not in self.words and w not in self.words.older
               and not (self.border_text and self.border_text in w)]
        for i in range(0, len(new), JOINED_WORDS):
            for word, ids in zip(new[i:i + JOINED_WORDS], self._encode_words(new[i:i + JOINED_WORDS]), strict=True):
                self.words.keep(word, ids)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """The encoder of a tokenizer file, built once per worker process."""
    return LibraryEncoder(path)


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI.

    ``dbfs:/`` folders are reached by their mount.
    """
    scheme, colon, rest = folder.partition(":/")
    if not colon:
        return pafs.FileSystem.from_uri(f"file://{os.path.abspath(folder)}")
    if scheme == "dbfs":
        rest = f"//dbfs/{rest.lstrip('/')}"
    return pafs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:/{rest}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into a data set in ``folder``; return its manifest.

    The tokenizer must split at white space, as each word is encoded on its
    own. Every document ends with ``end_id``; null and empty texts hold only
    that. Rows without a document id come first, stored under the smallest
    64-bit integer; rows with equal ids lie side by side.

    Manifest: ``shard``, ``name``, ``width`` (bytes of an id), ``docs``,
    ``tokens``, ``first_doc``, ``first_token``. An empty table gives no shards.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path)
        end = np.array([end_id], encoder.width).tobytes()
        fs, path = _open_folder(folder)
        name, out, lengths, ids, shard = uuid.uuid4().hex, None, [], [], None
        for batch in text_slices(batches):
            if out is None:
                shard = batch.column("shard")[0].as_py()
                out = fs.open_output_stream(f"{path}/{name}.ids")
            for tokens in encoder.encode(batch.column("text").to_pylist()):
                tokens += end
                lengths.append(len(tokens) // len(end))
                out.write(tokens)
            ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        for kind, data in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
            with fs.open_output_stream(f"{path}/{name}.{kind}") as f:
                f.write(data.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "shard": shard, "name": name, "width": len(end), "docs": len(lengths), "tokens": int(offsets[-1])}])

    fs, path = _open_folder(folder)
    fs.create_dir(path, recursive=True)
    lowest = F.lit(-(1 << 63)).cast("long")
    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )
    shards = write_table(
        ordered.mapInArrow(write, "shard long, name string, width long, docs long, tokens long"),
        table_path(docs.sparkSession, "token-shards"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(
        "*", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("first_doc"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"))


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """One file of a data set: mapped into memory where the folder is mounted, else read."""
    fs, path = _open_folder(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with fs.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.readall(), dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of a data set: ``doc_id``, ``start`` (tokens before it), ``n_tokens``,
    ``ids`` (binary, little-endian unsigned 32-bit). Every shard has a task of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens = map_file(folder, f"{shard['name']}.ids", f"<u{shard['width']}")
            offsets = map_file(folder, f"{shard['name']}.offsets", "<i8")
            docs = map_file(folder, f"{shard['name']}.docs", "<i8")
            at = 0
            while at < len(docs):
                # As many documents as fit in one batch, one at least.
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOKENS, "right")) - 1)
                ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1:to + 1])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[at:to]), pa.array(offsets[at:to] + shard["first_token"]),
                    pa.array(np.diff(offsets[at:to + 1])), pa.array(ids, pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])
                at = to

    # Ranges and a fixed number keep Spark from merging the few small rows that stand for large files.
    spread = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    rows = spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    return rows.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))
