"""Compressed tries over whole texts, with the least document id at each text's end."""

from __future__ import annotations


class Node:
    """A stretch of text that all texts below it share."""

    __slots__ = ("label", "least", "below")

    def __init__(self, label: bytes):
        self.label, self.least, self.below = label, None, {}


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` at ``at``; the two are known to differ."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Texts by their shared beginnings; equal texts end at the same node.

    ``least`` holds the smallest id that was inserted with a text.  A null id
    counts as larger than any other.
    """

    def __init__(self):
        self._root, self.size = Node(b""), 0

    def insert(self, text: bytes, name: object) -> Node:
        """The node where ``text`` ends, now with ``name`` counted in."""
        node, at = self._root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                fork = Node(child.label[:_shared(child.label, text, at)])
                child.label = child.label[len(fork.label):]
                fork.below[child.label[0]] = child
                child = node.below[text[at]] = fork
            node, at = child, at + len(child.label)
        key = (name is None, name)
        if node.least is None or key < node.least:
            node.least = key
        return node


def is_least(node: Node, name: object) -> bool:
    """Whether no smaller id than ``name`` was inserted with the node's text."""
    return (name is None, name) == node.least
