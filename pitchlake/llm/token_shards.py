"""Fixed-length token sequences in training order, in shards that are read straight through.

Texts are joined into streams of tokens and cut into sequences of equal length. A keyed Feistel
permutation gives every sequence its slot in the training order, without a shuffle table: the order
is the same in every run, and any slot can be computed on its own. A shard holds a range of slots at a
fixed stride, so a reader finds slot n by arithmetic and can resume anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.llm import bpe
from pitchlake.llm.tables import shuffles_removed, stored
from pitchlake.llm.words import utf8

ROUNDS = 4
TOKEN_TYPE = "<u2"  # for vocabularies of up to 65,536 ids
READ_ROWS = 1024  # sequences of a shard that are read at once
PASSES = 4  # parts of the training order that are shuffled one after the other
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _round_hash(half: np.ndarray, key: int) -> np.ndarray:
    h = (half + np.uint64(key)) * _ODD
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one map of 0 .. size - 1 onto itself.

    The network permutes the next even power of two; a value that lands outside is sent through again until it is inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = [int(k) for k in np.random.default_rng(key).integers(0, 1 << 63, ROUNDS)]
    slots = index.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> shift, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (_round_hash(right, k) & mask)
        slots[walking] = left << shift | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


def slot(index: Column, size: int, key: int) -> Column:
    """The slot of a sequence number among ``size`` sequences."""

    @F.arrow_udf("long")
    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), size, key))

    return slots.asNondeterministic()(index)  # so that a filter on the slot does not compute it a second time


def token_sequences(docs: DataFrame, tokenizer_json: str, length: int, end_token: int, text_col: str = "text") -> DataFrame:
    """``task, number, ids``: the texts as streams of ids, one per task, cut into sequences of ``length``.

    ``end_token`` follows every text, also an empty or NULL one, and fills up a task's last sequence.
    """

    def pack(batches):
        encode, end = bpe.encoder(tokenizer_json).encode, np.array([end_token], TOKEN_TYPE).tobytes()
        stride, waiting, number, task = length * len(end), bytearray(), 0, TaskContext.get().partitionId()
        for batch in batches:
            full = []
            for text in utf8(batch.column(0)):
                waiting += np.frombuffer(encode(text), "<u4").astype(TOKEN_TYPE).tobytes() + end if text else end
                if len(waiting) >= stride:
                    whole = len(waiting) // stride * stride
                    full += [bytes(waiting[a : a + stride]) for a in range(0, whole, stride)]
                    del waiting[:whole]
            yield _rows(task, number, full)
            number += len(full)
        if waiting:
            yield _rows(task, number, [bytes(waiting) + end * ((stride - len(waiting)) // len(end))])

    return docs.select(text_col).mapInArrow(pack, "task int, number long, ids binary")


def _rows(task: int, first: int, ids: list[bytes]) -> pa.RecordBatch:
    numbers = pa.array(range(first, first + len(ids)), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([task] * len(ids), pa.int32()), numbers, pa.array(ids, pa.binary())],
                                      ["task", "number", "ids"])


def _placed(docs: DataFrame, tokenizer_json: str, end_token: int, length: int, per_shard: int, key: int,
            text_col: str) -> tuple[DataFrame, int]:
    """``shard, slot, ids`` for every sequence, in no order yet, and the number of shards."""
    sequences = stored(token_sequences(docs, tokenizer_json, length, end_token, text_col), "token-sequences")
    counts = sequences.groupBy("task").agg(F.count("*").alias("n"))
    before = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    size = sequences.count()
    placed = (sequences.join(F.broadcast(before), "task")  # one row per task that read the texts
              .select(slot(F.col("before") + F.col("number"), size, key).alias("slot"), "ids")
              .select(F.expr(f"cast(slot div {per_shard} as int)").alias("shard"), "slot", "ids"))
    return placed, -(-size // per_shard)


def training_order(docs: DataFrame, tokenizer_json: str, end_token: int, length: int = 1024, per_shard: int = 8192,
                   key: int = 0, text_col: str = "text") -> DataFrame:
    """``shard, slot, ids`` for every sequence of the corpus: whole shards per partition, sorted by slot.

    Slots run from 0 without a gap; shard k holds slots ``k * per_shard`` up to ``(k + 1) * per_shard``.
    ``ids`` are ``length`` little-endian unsigned 16-bit integers. An empty table gives no sequence.
    """
    placed, n_shards = _placed(docs, tokenizer_json, end_token, length, per_shard, key, text_col)
    return placed.repartitionById(max(1, n_shards), F.col("shard")).sortWithinPartitions("slot")


def write_training_order(docs: DataFrame, tokenizer_json: str, end_token: int, folder: str, length: int = 1024,
                         per_shard: int = 8192, key: int = 0, text_col: str = "text") -> int:
    """Write the shards of :func:`training_order` as :func:`write_shards` does; returns their number.

    The shards are written in up to ``PASSES`` passes, each over a range of them. Spark removes a pass's shuffle files
    when it ends, so the disks never hold a shuffled copy of the whole corpus beside the shards.
    """
    placed, n_shards = _placed(docs, tokenizer_json, end_token, length, per_shard, key, text_col)
    step, written = max(1, -(-n_shards // PASSES)), 0
    with shuffles_removed(docs.sparkSession):
        for first in range(0, n_shards, step):
            part = placed.where(F.col("shard").between(first, first + step - 1))
            ordered = part.repartitionById(min(step, n_shards - first), F.col("shard") - first).sortWithinPartitions("slot")
            written += write_shards(ordered, folder).count()
    return written


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`training_order` as raw files ``shard-<n>.bin``; returns their list when it is run.

    ``folder`` is a URI or path that every executor reaches. A shard appears under its name only once it
    is complete, so a task that is run again replaces its file and a reader never sees half of one.
    """

    def write(batches):
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        attempt = TaskContext.get().taskAttemptId()
        shard = out = None
        first = count = 0

        def finished():
            out.close()
            store.move(f"{root}/{shard:06d}.{attempt}.part", f"{root}/shard-{shard:06d}.bin")
            return pa.RecordBatch.from_pylist([{"shard": shard, "first_slot": first, "sequences": count}], schema=listing)

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if out:
                        yield finished()
                    shard, first, count = row["shard"], row["slot"], 0
                    out = store.open_output_stream(f"{root}/{shard:06d}.{attempt}.part")
                out.write(row["ids"])
                count += 1
        if out:
            yield finished()

    listing = pa.schema([("shard", pa.int32()), ("first_slot", pa.int64()), ("sequences", pa.int64())])
    return ordered.mapInArrow(write, "shard int, first_slot long, sequences long")


def read_sequences(folder: str, length: int, per_shard: int, start: int = 0):
    """Yield the id arrays from slot ``start`` on, reading shard after shard."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    stride = length * np.dtype(TOKEN_TYPE).itemsize
    shard, skip = divmod(start, per_shard)
    while store.get_file_info(f"{root}/shard-{shard:06d}.bin").type == pa.fs.FileType.File:
        with store.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
            file.seek(skip * stride)
            while ids := file.read(stride):
                yield np.frombuffer(ids, TOKEN_TYPE)
        shard, skip = shard + 1, 0


def shard_rows(spark: SparkSession, folder: str, n_shards: int, length: int = 1024, per_shard: int = 8192) -> DataFrame:
    """``shard, slot, ids`` as the first ``n_shards`` files in ``folder`` hold them: one shard per partition, in slot order."""

    def read(batches):
        store, root = pa.fs.FileSystem.from_uri(folder)
        stride = length * np.dtype(TOKEN_TYPE).itemsize
        for shard in (s for batch in batches for s in batch.column(0).to_pylist()):
            slot = shard * per_shard
            with store.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
                while data := file.read_buffer(READ_ROWS * stride):
                    n = data.size // stride
                    ids = pa.Array.from_buffers(pa.binary(stride), n, [None, data]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([shard] * n, pa.int32()), pa.array(range(slot, slot + n), pa.int64()), ids],
                                                     ["shard", "slot", "ids"])
                    slot += n

    return spark.range(0, n_shards, 1, max(1, n_shards)).mapInArrow(read, "shard int, slot long, ids binary")
