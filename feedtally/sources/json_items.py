"""Streaming parser that extracts the elements of an array from a large JSON document.

A yearly feed is a single JSON object, which Spark would have to load as one row. The standard
library decoder delimits and validates each element, and the raw element text is passed to Spark.
"""

import codecs
import json
import re
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress

_WHITE_SPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# A token that ends or fails to parse this close to the end of the buffer may just be truncated.
_MAX_PARTIAL_TOKEN_CHARS = 16

# Sentinels yielded instead of element text to mark each occurrence of the target key.
ARRAY_STARTS = 0
NOT_AN_ARRAY = 1


def iter_array_elements(chunks: Iterable[bytes], key: str) -> Iterator[str | int]:
    """Yield the raw text of each element of the array under `key` in the top-level object.

    Each occurrence of `key` first yields `ARRAY_STARTS` or `NOT_AN_ARRAY`. Raises ValueError if the
    input is not exactly one UTF-8 JSON value, possibly after many elements have been yielded.
    """
    reader = _TextBuffer(chunks)
    if reader.peek() != "{":
        reader.skip()
    else:
        for _ in reader.members("{", "}"):
            is_target_key = json.loads(reader.key()) == key
            is_array = reader.peek() == "["
            if is_target_key:
                yield ARRAY_STARTS if is_array else NOT_AN_ARRAY
            if is_target_key and is_array:
                yield from (reader.value() for _ in reader.members("[", "]"))
            else:
                reader.skip()
    reader.expect("")


def load_json(text: str) -> object:
    """Strictly parse a single JSON value of any nesting depth. All numbers become floats."""
    with suppress(RecursionError):
        return json.loads(text, parse_constant=_reject_constant, parse_int=float)
    reader, stack = _TextBuffer([text.encode()]), [[]]
    for token in reader.tokens():
        if token in _CLOSING_BRACKETS:
            stack.append([])
        elif token in _CLOSING_BRACKETS.values():
            items = stack.pop()
            stack[-1].append(
                items if token == "]" else dict(zip(items[::2], items[1::2]))
            )
        elif token not in (",", ":"):
            stack[-1].append(json.loads(token, parse_int=float))
    reader.expect("")
    return stack[0][0]


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


class _TextBuffer:
    """A sliding buffer over decoded chunks, roughly the size of the value being read."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = codecs.iterdecode(chunks, "utf-8")
        self._decoder = json.JSONDecoder(parse_constant=_reject_constant, parse_int=str)
        self._buffer, self._at = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at end of input."""
        while True:
            self._at = _WHITE_SPACE.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._extend():
                return self._buffer[self._at : self._at + 1]

    def expect(self, char: str) -> None:
        """Consume `char` or raise ValueError. Pass '' to expect end of input."""
        if self.peek() != char:
            raise ValueError(f"expected {char!r} but found {self.peek()!r}")
        self._at += 1

    def members(self, opening: str, closing: str) -> Iterator[None]:
        """Consume the brackets and commas of an array or object, yielding before each member."""
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self._at += 1
                yield
        self.expect(closing)

    def key(self) -> str:
        """Consume an object key and its colon, and return the key's raw text."""
        if self.peek() != '"':
            raise ValueError("a key is no string")
        key = self.value()
        self.expect(":")
        return key

    def tokens(self) -> Iterator[str]:
        """Yield the tokens of the next value without recursing or buffering the whole value."""
        bracket_stack = []
        while True:
            if bracket_stack[-1:] == ["}"]:
                yield from (self.key(), ":")
            if (opening := self.peek()) in _CLOSING_BRACKETS:
                self.expect(opening)
                bracket_stack.append(_CLOSING_BRACKETS[opening])
                yield opening
                if self.peek() != bracket_stack[-1]:
                    continue
            else:
                yield self.value()
            while bracket_stack and self.peek() != ",":
                self.expect(bracket_stack[-1])
                yield bracket_stack.pop()
            if not bracket_stack:
                return
            self.expect(",")
            yield ","

    def skip(self) -> None:
        deque(self.tokens(), maxlen=0)

    def value(self) -> str:
        """Consume the next value and return its raw text."""
        self.peek()
        while True:
            safe_end = len(self._buffer) - _MAX_PARTIAL_TOKEN_CHARS
            try:
                _, end = self._decoder.raw_decode(self._buffer, self._at)
            except RecursionError:
                return "".join(self.tokens())
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos >= safe_end or error.msg.startswith(
                    "Unterminated"
                )
                if not (may_be_truncated and self._extend()):
                    raise ValueError(error.msg) from error
            else:
                if end < safe_end or not self._extend():
                    start, self._at = self._at, end
                    return self._buffer[start:end]

    def _extend(self) -> bool:
        """Drop consumed text and read enough to at least double the rest. No-op at end of input."""
        chars_needed = len(self._buffer) - self._at
        chunks = []
        for chunk in self._pieces:
            chunks.append(chunk)
            chars_needed -= len(chunk)
            if chars_needed < 0:
                break
        if chunks:
            self._buffer, self._at = "".join([self._buffer[self._at :], *chunks]), 0
        return bool(chunks)
