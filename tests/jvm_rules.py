"""Plain-Python statements of the JVM string and integer rules the column functions follow."""

import re

# Java's predefined classes are ASCII-only, unlike Python's Unicode-aware ones.
_JAVA_CLASSES = {r"\s": r"[ \t\n\x0b\f\r]", r"\W+": r"[^A-Za-z0-9_]+"}


def split(text: str, pattern: str) -> list[str]:
    """String.split(regex): trailing empty pieces removed; '' gives ['']."""
    pattern = _JAVA_CLASSES.get(pattern, pattern)
    if text == "":
        return [""]
    pieces = re.split(pattern, text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def trim(text: str) -> str:
    """String.trim(): strip characters up to U+0020 at both ends."""
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def utf16_length(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2


def to_int32(x: int) -> int:
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= (1 << 31) else x


def hash32(text: str, factor: int = 1) -> int:
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return to_int32(h * factor)
