"""An independent decoder of stringified catalog rows, used only to check the Spark decoding.

It reads the text character by character and shares no pattern with the library.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}


class Reader:
    """A position in a text; every method moves it past what it read or raises ValueError."""

    def __init__(self, text: str):
        self.text, self.at = text, 0

    def peek(self) -> str:
        return self.text[self.at: self.at + 1]

    def blank(self) -> str:
        while self.peek() and self.peek() in " \t\n\r\f\v":
            self.at += 1
        return self.peek()

    def take(self, char: str) -> None:
        if self.peek() != char:
            raise ValueError(f"no {char} at {self.at}")
        self.at += 1

    def until(self, stops: str) -> str:
        start = self.at
        while self.peek() and self.peek() not in stops:
            self.at += 1
        return self.text[start: self.at]

    def quoted(self) -> str:
        quote, out = self.peek(), ""
        if quote not in ("'", '"'):
            raise ValueError("no quoted text")
        self.at += 1
        while self.peek() != quote:
            out += self.until(f"\\{quote}")
            if self.peek() == "\\":
                escaped = self.text[self.at + 1]
                self.at += 2
                if escaped == "u":
                    out += chr(int(self.text[self.at: self.at + 4], 16))
                    self.at += 4
                else:
                    out += ESCAPES.get(escaped, escaped)
            elif not self.peek():
                raise ValueError("text without an end")
        self.at += 1
        return out

    def json_value(self) -> str | None:
        """The value as text; objects and lists as they are written."""
        start = self.at
        if self.peek() in ("'", '"'):
            return self.quoted()
        if self.peek() == "{":
            self.json_object()
        elif self.peek() == "[":
            self.sequence("[", "]", self.json_value)
        else:
            word = self.until(",}] \t\r\n")
            if word not in ("null", "true", "false") and number(word) is None:
                raise ValueError(f"no value: {word}")
            return None if word == "null" else word
        return self.text[start: self.at]

    def sequence(self, opening: str, closing: str, element) -> list:
        self.take(opening)
        out = []
        if self.blank() != closing:
            out.append(element())
            while self.blank() == ",":
                self.at += 1
                self.blank()
                out.append(element())
        self.take(closing)
        return out

    def json_object(self) -> dict:
        def entry():
            key = self.quoted()
            self.blank()
            self.take(":")
            self.blank()
            return key, self.json_value()
        return dict(self.sequence("{", "}", entry))

    def pair(self) -> tuple[str, str | None]:
        key = self.until("=,}]")
        self.take("=")
        value = self.until(",}]")
        if not key or not all(c.isalnum() or c == "_" for c in key) or not value or value[0] in "{[":
            raise ValueError(f"no pair: {key}={value}")
        return key, None if value == "null" else value

    def record(self) -> dict:
        start = self.at
        self.take("{")
        is_json = self.blank() in ("'", '"') and self.peek() != ""
        self.at = start
        return self.json_object() if is_json else dict(self.sequence("{", "}", self.pair))

    def element(self) -> dict | None:
        if self.text.startswith("null", self.at):
            self.at += 4
            return None
        return self.record()

    def end(self) -> None:
        if self.peek():
            raise ValueError("more text follows")


def record(text, fields):
    """(ok, {field: text-or-None})"""
    try:
        reader = Reader(text or "")
        found = reader.record()
        reader.end()
    except (ValueError, IndexError):
        return False, dict.fromkeys(fields)
    return True, {f: found.get(f) for f in fields}


def number(text):
    """Decimal or scientific notation; None for anything else, words for infinity or not-a-number included."""
    text = (text or "").strip()
    if not text or set(text) - set("0123456789+-.eE"):
        return None
    try:
        return Decimal(text)
    except ArithmeticError:
        return None


def money(text):
    n = number(text)
    return None if n is None else n.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def items(text):
    """None when unusable, else a list of (product_id, price, valid) or None for a null element."""
    try:
        reader = Reader(text or "")
        found = reader.sequence("[", "]", reader.element)
        reader.end()
    except (ValueError, IndexError):
        return None
    out = []
    for entry in found:
        product, price = (entry or {}).get("product_id"), money((entry or {}).get("price"))
        out.append(None if entry is None else (product, price, bool(product) and price is not None))
    return out
