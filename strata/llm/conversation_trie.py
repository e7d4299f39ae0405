"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Every turn gets an id of 16 bytes, a digest of role and text. A conversation's ids, one
behind the other, are its key. Conversations are put in the order of their keys and cut
into runs of equal length. A task builds an adaptive radix tree of one run and walks it;
only depths at the end of a turn are nodes of the trie.

A node is split between runs only if it lies on the path of a run's first or last
conversation. To tell, each run also sees the conversation before and the one behind it.
These few nodes are then merged; all figures of a run are made so that they add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.numbering import ordered_numbers
from strata.llm.radix import Node, insert, shared_length
from strata.llm.storage import stored

ID_BYTES = 16
#: Conversations of one tree.
RUN_ROWS = 10_000
#: A node of one run. `part` names a node split between runs; `parent_part` a parent that is split.
PARTS = ("run bigint, part binary, parent_part binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string")


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """`conv_id`, `key` (the ids of its turns, in order) and `sizes` (UTF-8 bytes of their texts).

    One conversation's ids and sizes, 24 bytes a turn, have to fit in a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    ids = turns.select("conv_id", F.struct("turn", F.substring(F.unhex(F.sha2(named, 256)), 1, ID_BYTES).alias("id"),
                                           F.octet_length(text).cast("long").alias("size")).alias("turn"))
    listed = ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    every = conversations.select("conv_id").distinct().join(listed, "conv_id", "left")
    return every.select("conv_id", F.coalesce("turns.id", F.array()).alias("key"),
                        F.coalesce("turns.size", F.array()).alias("sizes"))


def _walk(root: Node, ids: list[int], sizes: list[np.ndarray], before: int, after: int, run: int,
          first_key: bytes, last_key: bytes) -> list[tuple]:
    """The trie nodes of one run's tree; its values are places in `ids`, in the order of keys.

    `before` and `after` are the turns that the first and last conversation share with those
    outside the run. What a split node's figures count in one run, they don't count in another.
    """
    def part(depth: int, first: bool) -> bytes:
        key = first_key if first else last_key
        return hashlib.blake2b(key[:depth * ID_BYTES], digest_size=16).digest() + depth.to_bytes(8, "big")

    rows = []
    # What lies below a node: members' first and last place, smallest id, leaves, savings, topmost nodes and how many are new.
    done: dict[int, tuple] = {}
    todo = [(root, 0, False)]
    while todo:
        node, start, ready = todo.pop()
        end = start + len(node.path)
        if not ready:
            todo.append((node, start, True))
            todo.extend((below, end, False) for below in node.branches or ())
            continue
        low, high, least, leaves, saved, tops, new = len(ids), -1, None, 0, 0, [], 0
        count = len(node.values)
        if count:
            low, high, least = node.values[0], node.values[-1], min(ids[v] for v in node.values)
        for below in node.branches or ():
            b_low, b_high, b_least, b_leaves, b_saved, b_tops, b_new = done.pop(id(below))
            low, high, least = min(low, b_low), max(high, b_high), b_least if least is None else min(least, b_least)
            leaves, saved, new = leaves + b_leaves, saved + b_saved, new + b_new
            tops += b_tops
        ends = ",".join(str(i) for i in sorted(ids[v] for v in node.values))
        # Turns that end on this path, deepest first; the root is the turn of depth 0.
        for depth in range(end // ID_BYTES, (start // ID_BYTES if start or node is not root else -1), -1):
            old = low == 0 and depth <= before          # the run before has this node too
            goes_on = high == len(ids) - 1 and depth <= after  # the run behind has it too
            members = high - low + 1
            size = int(sizes[low][depth - 1]) if depth else 0
            leaves += not tops and not goes_on
            saved += (members - (not old)) * size
            split = old or goes_on
            for child in tops:
                if split:
                    rows[child][2] = part(depth, old)
                else:
                    rows[child][5] = least
            rows.append([run, part(depth, old) if split else None, None, least, depth, None, members, new, leaves, saved,
                         ends if split else None, None if split else hashlib.sha256(ends.encode()).hexdigest()])
            tops, new, ends = [len(rows) - 1], int(not old), ""
        done[id(node)] = (low, high, least, leaves, saved, tops, new)
    return rows


def _run_nodes(run: pa.Table) -> pa.Table:
    """Builds and walks the tree of one run; rows of the neighbouring runs only tell what is split."""
    run = run.sort_by("number")
    name = run.column("run")[0].as_py()
    numbers, ids = run.column("number").to_pylist(), run.column("conv_id").to_pylist()
    keys = [b"".join(key) for key in run.column("key").to_pylist()]
    own = [i for i, number in enumerate(numbers) if number // RUN_ROWS == name]
    first, last = own[0], own[-1]
    before = shared_length(keys[first - 1], keys[first]) // ID_BYTES if first else -1
    after = shared_length(keys[last], keys[last + 1]) // ID_BYTES if last + 1 < len(keys) else -1
    sizes = [np.asarray(value.values) for value in run.column("sizes").slice(first, len(own))]
    root = Node(b"", [])
    for place, i in enumerate(own):
        insert(root, keys[i], place)
    rows = _walk(root, ids[first:last + 1], sizes, before, after, name, keys[first], keys[last])
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)


_NAMES = [field.split()[0] for field in PARTS.split(", ")]
_TYPES = [{"binary": pa.binary(), "string": pa.string(), "bigint": pa.int64()}[field.split()[1]] for field in PARTS.split(", ")]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the rows of each split node, which follow each other in the order of runs.

    The ids of equal conversations are hashed as they come, so any number of them can be equal.
    """
    schema = pa.schema(list(zip(_NAMES, _TYPES)))
    node, hashed, some = None, None, False
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if node is None or row["part"] != node["part"]:
                if node:
                    rows.append({**node, "ends_sha256": hashed.hexdigest()})
                node, hashed, some = row, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
            if row["ends"]:
                hashed.update(("," if some else "").encode() + row["ends"].encode())
                some, node["ends"] = True, None
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if node:
        yield pa.RecordBatch.from_pylist([{**node, "ends_sha256": hashed.hexdigest()}], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, one row for each distinct sequence of first turns.

    `turns` has `conv_id`, `turn`, `role` and `text`; `conversations` also lists those without
    turns. Turns are ordered by `turn`, null first, and by digest where it is equal; null roles
    and texts are empty. A node has `conv_id` (its smallest member), `depth`, `parent_conv_id`,
    `n_convs` (members), `n_children`, `n_leaves` and `saved_tokens` of its subtree, and
    `ends_sha256` of the ids of conversations that end there, ascending, joined by commas.
    Rows with a null `conv_id` are left out; repeated rows are turns of their own. Other
    columns are not used. Without conversations there is no node, not even the root.
    """
    every = conversations if conversations is not None else turns
    keys = conversation_keys(turns.where("conv_id IS NOT NULL"), every.where("conv_id IS NOT NULL"))
    numbered = ordered_numbers(keys, ["key", "conv_id"])
    place = F.col("number") % RUN_ROWS
    own = F.floor((F.col("number") - place) / RUN_ROWS)
    seen_by = F.array_compact(F.array(own, F.when(place == 0, own - 1), F.when(place == RUN_ROWS - 1, own + 1)))
    seen = numbered.withColumn("run", F.explode(seen_by))
    runs = numbered.agg(F.max(own)).first()[0]
    nodes = stored(seen.where(F.col("run").between(0, runs or 0)).groupBy("run").applyInArrow(_run_nodes, PARTS), "trie-parts")

    split = nodes.where("part IS NOT NULL")
    whole = stored(split.repartition("part").sortWithinPartitions("part", "run").mapInArrow(_merged, PARTS), "trie-split-nodes")
    # A split parent's smallest member goes back to its runs, so that no node is a hot key.
    parents = (split.select("run", "part").join(whole.select("part", F.col("conv_id").alias("_parent")), "part")
               .withColumnRenamed("part", "parent_part"))
    found = nodes.where("part IS NULL").unionByName(whole).join(parents, ["run", "parent_part"], "left")
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", "saved_tokens", "ends_sha256")
