"""Corpus-wide figures of n-grams or lines, brought to the documents that hold them.

The counts of all n-grams of a large corpus fit neither the Spark driver nor a
broadcast.  Documents are therefore dealt into blocks of a few megabytes.
Every block asks for the distinct n-grams it holds, with its own figures; those
of all blocks are summed (or their least is taken) range by range of the n-gram
hashes, and each block gets the results of just its own n-grams back.  An n-gram
that stands in a third of all documents travels once per block, not once per
document.  The texts themselves travel compressed, each by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Bits of an n-gram key; the upper ones choose the range that sums it.
KEY_BITS = 56
#: Lower bytes of the steps between a block's keys that are as good as random.
NOISE_BYTES = 4
#: Text in a block, about, at most; a task holds the words of one block at a time.
BLOCK_BYTES = 4 << 20
#: Blocks for each shuffle partition at least, so that small inputs keep all tasks busy.
BLOCKS = 2


#: Gives the key and the block's own figure (int64) of every item, and whatever ``Use`` needs besides.
Items = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, Any]]
#: Gives result rows from a block, what came with its items, and their corpus-wide figures, in their order.
Use = Callable[[pa.Table, Any, np.ndarray], pa.Table]


def to_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys from 64-bit hashes."""
    return hashes >> np.uint64(64 - KEY_BITS)


def _squeeze(data: bytes | pa.Buffer) -> bytes:
    return len(data).to_bytes(8, "big") + pa.compress(data, "zstd", asbytes=True)


def _stretch(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "big"), "zstd", asbytes=True)


def _planes(values: np.ndarray, width: int) -> np.ndarray:
    """The lower ``width`` bytes of 64-bit values, by position from the uppermost on."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T


def _joined(planes: np.ndarray) -> np.ndarray:
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, 8 - len(planes) :] = planes.T
    return out.view(">u8").ravel().astype(np.uint64)


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys in little space, by the steps from each to the next.

    The lower bytes of steps are noise.  They are kept as they are, because next
    to them the upper ones, which hardly change, would be compressed less.
    """
    planes = _planes(np.diff(keys, prepend=keys.dtype.type(0)), KEY_BITS // 8)
    upper, lower = np.split(planes, [-NOISE_BYTES])
    return len(keys).to_bytes(8, "big") + lower.tobytes() + pa.compress(upper.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size, rows = int.from_bytes(data[:8], "big"), KEY_BITS // 8 - NOISE_BYTES
    lower = np.frombuffer(data, np.uint8, NOISE_BYTES * size, 8).reshape(NOISE_BYTES, size)
    upper = pa.decompress(data[8 + NOISE_BYTES * size :], rows * size, "zstd", asbytes=True)
    planes = np.concatenate([np.frombuffer(upper, np.uint8).reshape(rows, size), lower])
    return np.cumsum(_joined(planes), dtype=np.uint64)


def pack_figures(values: np.ndarray) -> bytes:
    """Figures (int64) in little space; most of them are small."""
    return _squeeze(_planes(values.view(np.uint64), 8).tobytes())


def unpack_figures(data: bytes) -> np.ndarray:
    return _joined(np.frombuffer(_stretch(data), np.uint8).reshape(8, -1)).view(np.int64)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with every text compressed."""
    for batch in batches:
        texts = (t.as_buffer() for t in batch["text"].cast(pa.binary()))
        packed = pa.array([None if t is None else _squeeze(t) for t in texts], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", packed)


def unpack_texts(table: pa.Table) -> pa.Table:
    texts = pa.array([None if t is None else _stretch(t) for t in table["text"].to_pylist()], pa.binary())
    return table.set_column(table.schema.get_field_index("text"), "text", texts.view(pa.string()))


def grouped(keys: np.ndarray, values: np.ndarray, combine: np.ufunc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted, the combined values of each, and every item's place among them."""
    if not len(keys):
        return keys, values, np.empty(0, np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(new) - 1
    return ordered[first], combine.reduceat(values[order], first), where


def with_corpus_figures(docs: DataFrame, items: Items, use: Use, schema: StructType | str, least: bool = False) -> DataFrame:
    """The rows that ``use`` makes of each block of ``docs`` and the figures of its items.

    Figures of a key from several blocks are summed, or with ``least`` the
    smallest is taken.  ``use`` also gets the column ``block``.  The number of
    blocks, and of ranges, follows the bytes in the column ``text``, which are
    summed first.  A block sends a row only to ranges in which it has a key, so
    there are never more rows than keys.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    needed = -(-size // BLOCK_BYTES)
    ranges = max(parts, needed)
    block = F.pmod(F.xxhash64(*docs.columns), F.lit(max(parts * BLOCKS, needed))).cast("int")
    numbered = docs.withColumn("block", block)
    packed = StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in numbered.schema])
    blocks = numbered.mapInArrow(pack_texts, packed).repartition(parts, "block")
    limits = (np.arange(1, ranges) * (2**KEY_BITS // ranges)).astype(np.uint64)
    combine = np.minimum if least else np.add

    def questions(table: pa.Table) -> pa.Table:
        keys, values, _ = items(unpack_texts(table))
        keys, values, _ = grouped(keys, values, combine)
        cuts = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "span": pa.array(filled.astype(np.int32)),
                "block": pa.array([table["block"][0].as_py()] * len(filled), pa.int32()),
                "keys": pa.array([pack(keys[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary()),
                "figures": pa.array([pack_figures(values[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary()),
            }
        )

    def answers(table: pa.Table) -> pa.Table:
        asked = [unpack(k.as_py()) for k in table["keys"]]
        values = np.concatenate([unpack_figures(f.as_py()) for f in table["figures"]])
        keys, values, where = grouped(np.concatenate(asked), values, combine)
        figures = [pack_figures(f) for f in np.split(values[where], np.cumsum([len(k) for k in asked])[:-1])]
        return pa.table({"span": table["span"], "block": table["block"], "figures": pa.array(figures, pa.binary())})

    def results(table: pa.Table, told: pa.Table) -> pa.Table:
        table, told = unpack_texts(table), told.sort_by("span")
        values = np.concatenate([np.empty(0, np.int64), *(unpack_figures(f.as_py()) for f in told["figures"])])
        keys, own, more = items(table)
        return use(table, more, values[grouped(keys, own, combine)[2]])

    asked = blocks.groupBy("block").applyInArrow(questions, "span int, block int, keys binary, figures binary")
    told = asked.groupBy("span").applyInArrow(answers, "span int, block int, figures binary")
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(results, schema)
