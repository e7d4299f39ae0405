"""Adaptive radix tree over byte keys, any of which may be the beginning of another.

A node holds the bytes that all keys below it share (path compression) and its branches by
their next byte. Branches start as a short list and change their layout as they grow.
"""

from __future__ import annotations

from collections.abc import Iterator


class Few:
    """Up to 16 branches: their bytes in one string, which is searched."""

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Some | All:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            grown = Some()
            for old, held in zip(self.bytes, self.nodes):
                grown.put(old, held)
            return grown.put(byte, node)
        else:
            self.bytes.append(byte)
            self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter([self.nodes[self.bytes.index(b)] for b in sorted(self.bytes)])


class Some:
    """Up to 48 branches: a table from byte to place in the list of nodes."""

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: Node) -> Some | All:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            grown = All()
            for old, place in enumerate(self.places):
                if place:
                    grown.put(old, self.nodes[place - 1])
            return grown.put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class All:
    """Up to 256 branches, each at its byte's place."""

    def __init__(self) -> None:
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> All:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """`path`: the bytes from the parent on; `values`: those of the key that ends here."""

    __slots__ = ("path", "values", "branches")

    def __init__(self, path: bytes, values: list) -> None:
        self.path, self.values, self.branches = path, values, None

    def branch(self, node: Node) -> None:
        self.branches = (self.branches or Few()).put(node.path[0], node)


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def insert(root: Node, key: bytes, value) -> None:
    """Adds a value under its key; the root's path is empty."""
    node, at = root, 0
    while at < len(key):
        below = node.branches.get(key[at]) if node.branches else None
        if below is None:
            node.branch(Node(key[at:], [value]))
            return
        same = shared_length(below.path, key[at:at + len(below.path)])
        if same < len(below.path):  # the paths part here: a node in between takes what they share
            between = Node(below.path[:same], [])
            below.path = below.path[same:]
            between.branch(below)
            node.branch(between)
            below = between
        node, at = below, at + same
    node.values.append(value)
