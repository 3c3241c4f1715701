"""Ask corpus-wide questions about hashed keys and bring the answers back to the texts.

Documents are first packed into blocks of a few megabytes.  Each block sends its
keys, in sorted columns, to the bucket that owns their hash range; a bucket sees
every occurrence of its keys over the corpus and answers each of them; answers
return to their block in the order of its keys.  A frequent key is sent once per
block (callers aggregate inside the block), so no bucket grows with one key, and
nothing but column arrays crosses the shuffle.

If every block wrote to every bucket, the number of messages would grow with the square
of the text.  Beyond ``FAN`` buckets, messages therefore go through relays: a block writes
to ranges of ``FAN`` buckets each, and a relay bundles what several blocks have for one
range before it writes to that range's buckets.  Answers take the same way back.  Messages
then grow in proportion to the text, and a little faster beyond ``FAN`` ranges (16 TB).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import BATCH_BYTES, Texts, order_of, texts_of
from creditlens.session import reliable_checkpoint

BLOCK_BYTES = 8 << 20
#: Text bytes whose keys one bucket answers for.
BUCKET_BYTES = 16 << 20

#: Buckets that are written to directly; with more, each relay serves so many.
FAN = 1024

#: Text hashed at a time inside a block: small slices stay in the processor's cache.
SLICE_BYTES = 1 << 19

Columns = dict[str, np.ndarray]


def pack_table(table: pa.Table, codec: str = "zstd") -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(payload)).read_all()


def block_texts(block: pa.Table) -> Iterator[Texts]:
    return texts_of(block.to_batches(), max_bytes=SLICE_BYTES)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal significance side by side: constant high bytes then cost nothing once compressed."""
    values = np.ascontiguousarray(values)
    if values.dtype.kind == "S":
        return values.tobytes()
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def pack_columns(columns: Columns) -> bytes:
    names = list(columns)
    arrays = [pa.array([_planes(columns[n])], pa.binary()) for n in names]
    fields = [pa.field(n, pa.binary(), metadata={"dtype": columns[n].dtype.str}) for n in names]
    return pack_table(pa.table(arrays, schema=pa.schema(fields)))


def unpack_columns(payload: bytes) -> Columns:
    table = unpack_table(payload)
    out = {}
    for field in table.schema:
        kind = np.dtype(field.metadata[b"dtype"].decode())
        data = np.frombuffer(table.column(field.name)[0].as_buffer(), np.uint8)
        out[field.name] = data.view(kind) if kind.kind == "S" else np.ascontiguousarray(data.reshape(kind.itemsize, -1).T).view(kind).reshape(-1)
    return out


def pack_documents(documents: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Blocks of whole documents: ``block``, ``n_bytes``, ``payload``, kept in the shared checkpoint folder.

    ``documents`` has a ``text`` column without NULLs.  Block ids are fixed by the
    checkpoint, so later jobs can refer to them even after executors are lost.
    """
    block_bytes = block_bytes or BLOCK_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            payload = pack_table(pa.Table.from_batches(held))
            return pa.RecordBatch.from_pydict(
                {"block": pa.array([number], pa.int64()), "n_bytes": pa.array([size], pa.int64()),
                 "payload": pa.array([payload], pa.binary())})

        for texts in texts_of(batches, max_bytes=min(BATCH_BYTES, block_bytes)):
            if size and size + len(texts.data) > block_bytes:
                yield block()
                held, size, number = [], 0, number + 1
            held.append(texts.batch)
            size += len(texts.data)
        if held:
            yield block()

    return reliable_checkpoint(documents.mapInArrow(pack, "block long, n_bytes long, payload binary"))


def bucket_count(blocks: DataFrame) -> int:
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return 1 + total // BUCKET_BYTES


_MESSAGE = "bucket int, block long, sources array<bigint>, sizes array<bigint>, payload binary"
_ANSWER = f"{_MESSAGE}, facts map<string,bigint>"


def _parts(columns: Columns, places: range, width: int) -> Iterator[tuple[int, Columns]]:
    """Rows of ascending keys cut into the given places, each of which owns ``width`` keys."""
    edges = np.array([min(i * width, (1 << 64) - 1) for i in places], np.uint64)
    cuts = [*np.searchsorted(columns["key"], edges).tolist(), len(columns["key"])]
    for place, start, stop in zip(places, cuts, cuts[1:]):
        if stop > start:
            yield place, {n: v[start:stop] for n, v in columns.items()}


def _message(bucket: int, block: int, columns: Columns, sources=(), sizes=()) -> pa.RecordBatch:
    # ascending keys travel as their differences, which are shorter
    columns = columns | {"key": np.diff(columns["key"], prepend=np.uint64(0))}
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), pa.array([sources], pa.list_(pa.int64())),
         pa.array([sizes], pa.list_(pa.int64())), pa.array([pack_columns(columns)], pa.binary())],
        ["bucket", "block", "sources", "sizes", "payload"])


def _relayed(sent: DataFrame, ranges: int, width: int, batches: int) -> DataFrame:
    """Bundle the messages of some blocks to one range of buckets, and write them to these buckets."""

    def bundle(group: pa.Table) -> pa.Table:
        relay, first = group["relay"][0].as_py(), group["bucket"][0].as_py() * FAN
        bundles: dict[int, list] = {}
        for block, payload in zip(group["block"].to_pylist(), group["payload"]):
            columns = unpack_columns(payload.as_buffer())
            columns["key"] = np.cumsum(columns["key"], dtype=np.uint64)
            for bucket, part in _parts(columns, range(first, first + FAN), width):
                bundles.setdefault(bucket, []).append((block, part))
        return pa.Table.from_batches([
            _message(bucket, relay, {n: np.concatenate([part[n] for _, part in parts]) for n in parts[0][1]},
                     [block for block, _ in parts], [len(part["key"]) for _, part in parts])
            for bucket, parts in bundles.items()])

    relay = F.col("bucket") + F.pmod(F.xxhash64("block"), F.lit(batches)) * ranges
    return sent.withColumn("relay", relay.cast("long")).groupBy("relay").applyInArrow(bundle, _MESSAGE)


def _returned(answered: DataFrame) -> DataFrame:
    """Undo the relays' bundles: per block and range of buckets one message of answers."""

    def split(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        found: dict[int, list] = {}
        facts: dict[str, int] = {}
        for row in range(group.num_rows):
            columns = unpack_columns(group["payload"][row].as_buffer())
            ends = np.cumsum(group["sizes"][row].as_py()).tolist()
            for block, start, stop in zip(group["sources"][row].as_py(), [0, *ends], ends):
                found.setdefault(block, []).append({n: v[start:stop] for n, v in columns.items()})
            for name, value in group["facts"][row].as_py():
                facts[name] = facts.get(name, 0) + value
        n, place = len(found), group["bucket"][0].as_py() // FAN
        return pa.table({
            "bucket": pa.repeat(pa.scalar(place, pa.int32()), n), "block": pa.array(found, pa.int64()),
            "sources": pa.array([[]] * n, pa.list_(pa.int64())), "sizes": pa.array([[]] * n, pa.list_(pa.int64())),
            "payload": pa.array([pack_columns({n: np.concatenate([p[n] for p in parts]) for n in parts[0]})
                                 for parts in found.values()], pa.binary()),
            "facts": pa.array([list(facts.items())] + [[]] * (n - 1), pa.map_(pa.string(), pa.int64()))})

    return answered.groupBy("block").applyInArrow(split, _ANSWER)


def ask(blocks: DataFrame, questions: Callable[[pa.Table], Columns],
        answers: Callable[[np.ndarray, Columns], tuple[Columns, dict[str, int]]],
        buckets: int) -> DataFrame:
    """Answer every block's questions with a view of the whole corpus.

    ``questions(block)`` returns columns of equal length; column ``key`` (uint64,
    ascending) decides the bucket.  ``answers(keys, columns)`` gets all questions of
    one bucket and returns columns aligned with them, and whole numbers to add up
    over all buckets.  The result holds, per block and bucket, one ``payload`` of
    answer columns for :func:`with_answers`, and the numbers once per bucket in
    ``facts`` for :func:`total_facts`.
    """
    width = (1 << 64) // buckets + 1
    ranges = -(-buckets // FAN) if buckets > FAN else 0

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                columns = questions(unpack_table(payload.as_buffer()))
                for place, part in _parts(columns, range(ranges or buckets), width * (FAN if ranges else 1)):
                    yield _message(place, block, part)

    def reply(group: pa.Table) -> pa.Table:
        parts = [unpack_columns(p.as_buffer()) for p in group["payload"]]
        columns = {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}
        sizes = np.cumsum([0] + [len(p["key"]) for p in parts]).tolist()
        keys = np.concatenate([np.cumsum(p["key"], dtype=np.uint64) for p in parts])
        del columns["key"], parts
        found, facts = answers(keys, columns)
        return pa.table({
            "block": group["block"], "bucket": group["bucket"], "sources": group["sources"], "sizes": group["sizes"],
            "payload": pa.array([pack_columns({n: v[a:b] for n, v in found.items()})
                                 for a, b in zip(sizes, sizes[1:])], pa.binary()),
            "facts": pa.array([list(facts.items())] + [[]] * (group.num_rows - 1), pa.map_(pa.string(), pa.int64()))})

    sent = blocks.select("block", "payload").mapInArrow(send, _MESSAGE)
    if ranges:
        sent = _relayed(sent, ranges, width, -(-blocks.count() // ranges))
    answered = sent.groupBy("bucket").applyInArrow(reply, _ANSWER)
    return _returned(answered) if ranges else answered


def total_facts(answers: DataFrame) -> dict[str, int]:
    rows = answers.select(F.explode("facts").alias("name", "value")).groupBy("name").agg(F.sum("value"))
    return {name: value for name, value in rows.collect()}


def read_answers(rows: pa.Table) -> Columns:
    """Answer columns of one block, in the order of its questions."""
    order = np.argsort(rows["bucket"].to_numpy())
    parts = [unpack_columns(rows["payload"][int(i)].as_buffer()) for i in order]
    return {n: np.concatenate([p[n] for p in parts]) for n in parts[0]} if parts else {}


def with_answers(blocks: DataFrame, answers: DataFrame | list[DataFrame],
                 use: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Bring answers back to the documents of their block and apply ``use(documents, *answers)``.

    ``documents`` also names their ``block``.  A block without questions gets no answer columns.
    """
    answers = answers if isinstance(answers, list) else [answers]
    sources = range(len(answers))

    def meet(block: pa.Table, replies: pa.Table) -> pa.Table:
        if not block.num_rows:
            raise RuntimeError("answers refer to a block that does not exist")
        documents = unpack_table(block["payload"][0].as_buffer())
        documents = documents.append_column("block", pa.repeat(block["block"][0], documents.num_rows))
        source = replies["source"].to_numpy()
        return use(documents, *(read_answers(replies.filter(pa.array(source == i))) for i in sources))

    right = None
    for i, one in enumerate(answers):
        one = one.select("block", "bucket", "payload", F.lit(i).alias("source"))
        right = one if right is None else right.union(one)
    left = blocks.select("block", "payload").groupBy("block")
    return left.cogroup(right.groupBy("block")).applyInArrow(meet, schema)


class Groups:
    """Equal keys gathered: per-key sums and minima, and their spread back over all rows."""

    def __init__(self, keys: np.ndarray):
        self._order = order_of(keys)
        ranked = keys[self._order]
        first = np.ones(len(keys), bool)
        first[1:] = ranked[1:] != ranked[:-1]
        self._starts = np.flatnonzero(first)
        self.keys = ranked[first]
        self._group = np.cumsum(first) - 1

    def reduce(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per distinct key, in key order."""
        return how.reduceat(values[self._order], self._starts) if len(self._starts) else values[:0]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Per-key values back on the rows they came from."""
        out = np.empty(len(self._order), values.dtype)
        out[self._order] = values[self._group]
        return out
