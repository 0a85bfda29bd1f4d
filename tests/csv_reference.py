"""A plain sequential CSV reader over landed lines, used as the expected result in tests.

It walks each file's lines in order with a character-level state machine, so it shares
no logic with the distributed record assembly it checks.
"""

from __future__ import annotations

import re

BLANK = re.compile("^[\\s\ufeff]*$")


def split_fields(text: str) -> list[str | None]:
    """Fields of one record; quoted fields lose their quotes, empty fields are None."""
    fields: list[str | None] = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while i < n:
                ch = text[i]
                if ch == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(ch)
                i += 1
            # text after a closing quote up to the comma stays in the field
            while i < n and text[i] != ",":
                buf.append(text[i])
                i += 1
            value = "".join(buf)
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value = text[i:j]
            i = j
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append(None)
            return fields


def records_of_file(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(first line number, record text) for each record of one file, header included."""
    out: list[tuple[int, str]] = []
    current: list[str] | None = None
    start = 0
    quotes = 0
    for line_no, line in sorted(lines):
        inside = quotes % 2 == 1
        if inside:
            current.append(line)
        elif BLANK.match(line):
            pass
        else:
            if current is not None:
                out.append((start, "\n".join(current)))
            current, start = [line], line_no
        quotes += line.count('"')
    if current is not None:
        out.append((start, "\n".join(current)))
    return out
