"""Token ids of a corpus as compressed, checksummed blocks in document order.

Documents are dealt to tasks by ranges of their order, so every task codes its
documents as they come and writes one file. A row of a file holds about
``BLOCK_IDS`` ids of whole documents as one block (see :mod:`.range_coder`), the
documents' keys and lengths, and the number of ids that precede the row in its
file. A document that is much longer goes on in further blocks of its row.
Parquet is the container, uncompressed: its committer drops what a lost or
repeated task wrote, and any store that Spark reads will do. Blocks are coded
independently, so a reader can start at any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqflow.llm.bpe import Encoder, byte_alphabet
from seqflow.llm.range_coder import compress, decompress

BLOCK_IDS = 1 << 21
BLOCKS = "file int, first_id long, n_ids long, keys array<long>, lengths array<long>, blocks array<binary>"
TOKENS = "key long, start long, n_tokens long, ids binary"


@lru_cache(1)
def _library_encoder(tokenizer_json: str) -> tuple[Encoder, int]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    model, alphabet = tokenizer.model, {byte: char for char, byte in byte_alphabet().items()}

    def encode(pieces: list[bytes]) -> list[list[int]]:
        # The texts are cut already, so the library's model takes the pieces as they are,
        # in the letters of the vocabulary.
        letters = b"".join(pieces).decode("latin-1").translate(alphabet)
        ends = list(accumulate(map(len, pieces), initial=0))
        return [[token.id for token in model.tokenize(letters[a:b])] for a, b in pairwise(ends)]

    return Encoder(special, encode), tokenizer.get_vocab_size()


def write_token_files(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int,
                      key: str = "doc_id", text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Tokenise ``text`` (null: empty), end every document with ``end_id`` and
    write the ids to ``path`` in ascending order of ``key``.

    ``tokenizer`` is a byte-level BPE file from :func:`.bpe.share_tokenizer`; its
    library encodes each distinct piece of text. Rows with equal keys follow each
    other in the order of their texts' hashes; null keys come first.
    """
    tie = F.xxhash64(text)
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), tie.alias("tie"))
               .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_ids = _library_encoder(tokenizer.value)
        file, first = TaskContext.get().partitionId(), 0
        keys: list = []
        parts: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            blocks = [compress(b, max(n_ids, end_id + 1)) for b in np.array_split(ids, -(-len(ids) // (2 * block_ids)))]
            row = [[file], [first], [len(ids)], [keys], [[len(p) for p in parts]], [blocks]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())), strict=True)],
                ["file", "first_id", "n_ids", "keys", "lengths", "blocks"])

        for batch in batches:
            at = 0
            for ids, bounds in encoder.batches(batch.column(1)):
                for i in range(len(bounds) - 1):
                    keys.append(batch.column(0)[at + i].as_py())
                    parts.append(np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)))
                    size += len(parts[-1])
                    if size >= block_ids:
                        yield block()
                        keys, parts, first, size = [], [], first + size, 0
                at += len(bounds) - 1
        if parts:
            yield block()

    ordered.mapInArrow(coded, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: key, ids of all documents before it,
    its number of ids with the end id, and the ids (little-endian, 32 bits)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per file, so this window is as small as the list of files.
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", F.coalesce(before, F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([decompress(b) for b in row["blocks"]]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], pa.int64()), pa.array(starts + row["offset"] + row["first_id"]),
                    pa.array(ends - starts), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], ["key", "start", "n_tokens", "ids"])

    return blocks.join(files, "file").mapInArrow(read, TOKENS)


