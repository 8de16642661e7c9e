"""Slow, pure-Python reference implementations of the parsing rules, used to verify the Spark versions."""

import re
from datetime import date


def lenient_split(line: str) -> list[str]:
    split_positions = [
        i for i, char in enumerate(line) if char == "," and line.count('"', i) % 2 == 0
    ]
    return [
        line[start + 1 : end]
        for start, end in zip([-1, *split_positions], [*split_positions, len(line)])
    ]


def parse_csv_line_strict(line: str) -> list[str | None] | None:
    """Parse a CSV line into values, or return None if its quoting is malformed."""
    values = []
    for field in lenient_split(line):
        if '"' in field:
            if (
                len(field) < 2
                or field[0] != '"'
                or field[-1] != '"'
                or '"' in field[1:-1].replace('""', "")
            ):
                return None
            field = field[1:-1].replace('""', '"')
        values.append(field or None)
    return values


def number(text: str | None) -> float | None:
    if text is None or not text.isascii():
        return None
    text = text.strip(" \t\n\v\f\r")
    if re.fullmatch("[+-]?(NaN|Infinity)", text):
        return float(text)
    if re.search(r"[\s_iInN]", text):
        return None
    text = text[:-1] if text[-1:] in ("d", "D", "f", "F") else text
    try:
        return (
            float.fromhex(text)
            if re.match("[+-]?0x.*p", text, re.IGNORECASE)
            else float(text)
        )
    except ValueError:
        return None
    except OverflowError:
        return float("-inf" if text.startswith("-") else "inf")


def day(text: str | None) -> date | None:
    if text is None or not re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        return date(int(text[6:]), int(text[:2]), int(text[3:5]))
    except ValueError:
        return None


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]
