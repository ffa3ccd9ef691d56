"""SentencePiece normalisation that tracks the source offset of every output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# SentencePiece's whitespace marker.
SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


@dataclass(frozen=True)
class Normalizer:
    """Applies the normalisation rules defined in a model file.

    `character_map` is the model's compiled rule set: a double-array trie of source sequences,
    followed by their null-terminated replacements. It is empty for identity normalisation.
    `protected` symbols take precedence over these rules and are left unchanged.
    """

    character_map: bytes = b""
    protected: tuple[bytes, ...] = ()
    add_space: bool = True
    space_as_suffix: bool = False
    collapse_spaces: bool = True
    mark_spaces: bool = True

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        data, offsets, first_deletion = self._rewrite(text)
        if self.collapse_spaces:
            data, offsets = self._collapse(data, offsets)
        if self.add_space and (len(data) or text and not self.collapse_spaces):
            pos = 0
            source_offset = min(offsets[0], first_deletion)
            if self.space_as_suffix:
                pos, source_offset = len(data), offsets[-1]
            data = np.insert(data, pos, _SPACE)
            offsets = np.insert(offsets, pos, source_offset)
        if not self.mark_spaces:
            return data.tobytes(), offsets
        widths = np.append(np.where(data == _SPACE, len(SPACE_MARK), 1), 1)
        return data.tobytes().replace(b" ", SPACE_MARK), np.repeat(offsets, widths)

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the longest matching rule at each position, left to right.

        Returns the rewritten bytes, the source offset of the match or character that produced each
        byte, and the offset of the first deletion (`len(text)` if there is none).
        """
        data = np.frombuffer(text, np.uint8)
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        char_offsets = np.repeat(char_starts, np.diff(char_starts, append=len(text)))

        matches = dict(self._matching_rules(data, char_starts))
        for symbol in sorted(self.protected, key=len):
            pos = -1
            while (pos := text.find(symbol, pos + 1)) >= 0:
                matches[pos] = len(symbol), symbol

        parts = []
        offset_parts = []
        cursor = 0
        first_deletion = len(text)
        for start, (length, replacement) in sorted(matches.items()):
            if start >= cursor:
                parts += text[cursor:start], replacement
                offset_parts += char_offsets[cursor:start], np.full(
                    len(replacement), start
                )
                cursor = start + length
                first_deletion = (
                    first_deletion if replacement else min(first_deletion, start)
                )
        rewritten = np.frombuffer(b"".join([*parts, text[cursor:]]), np.uint8)
        offsets = np.concatenate(
            [*offset_parts, char_offsets[cursor:], [len(text)]], dtype=np.int32
        )
        return rewritten, offsets, first_deletion

    def _matching_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Traverse the trie from all `starts` at once, yielding matches from shortest to longest."""
        if not self.character_map:
            return
        trie_bytes = int.from_bytes(self.character_map[:4], "little")
        units = np.frombuffer(self.character_map, "<u4", trie_bytes // 4, offset=4)
        labels = np.append(data, 0xFF).astype(
            np.uint32
        )  # Sentinel: 0xFF never occurs in UTF-8
        nodes = np.full(len(starts), _child_offset(units[0]))
        length = 0
        while len(starts):
            label = labels[starts + length]
            nodes = nodes ^ label
            has_child = (units[nodes] & 0x800000FF) == label
            starts = starts[has_child]
            unit = units[nodes[has_child]]
            nodes = nodes[has_child] ^ _child_offset(unit)
            length = length + 1
            is_terminal = (unit & 0x100) != 0
            replacement_offsets = (
                4 + trie_bytes + (units[nodes[is_terminal]] & 0x7FFFFFFF)
            )
            for start, pos in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist()
            ):
                yield start, (
                    length,
                    self.character_map[pos : self.character_map.index(0, pos)],
                )

    def _collapse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Trim leading and trailing spaces and collapse consecutive spaces."""
        is_space = data == _SPACE
        keep_mask = ~(is_space & np.append(True, is_space)[:-1])
        data = data[keep_mask]
        offsets = offsets[np.append(keep_mask, True)]
        text, end = data.tobytes(), len(data)
        space_symbols = (b" ", SPACE_MARK) if self.mark_spaces else (b" ",)
        while text.endswith(space_symbols, 0, end):
            end -= 1 if text[end - 1] == _SPACE else len(SPACE_MARK)
        return data[:end], offsets[: end + 1]


def _child_offset(unit: np.ndarray) -> np.ndarray:
    """Return a trie unit's top 22 bits, multiplied by 256 if its extension bit is set."""
    return (unit >> 10) << ((unit & 0x200) >> 6)
