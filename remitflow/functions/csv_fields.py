"""Single-pass, linear-time extraction of fields from CSV lines inside the JVM.

Streams use *lenient* parsing: a comma is a delimiter if an even number of quotes follows it, so
any input can be split. File loads use *strict* parsing: a field either contains no quotes or is
quoted with inner quotes doubled. Spark's CSV parser supports neither mode, as it does not expose
whether a field was quoted and silently repairs malformed quoting.

One regex matches the whole line and captures the requested fields, so no strings are allocated for the
others. All repeated groups are possessive, so that long lines cannot overflow the regex engine's stack.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE = '"'
_LENIENT_FIELD = r'(?:"[^"]*"|[^,"]+)*+'
_UNQUOTED_FIELD = r'[^,"]*'
_QUOTED_CONTENT = r'[^"]*(?:""[^"]*)*+'
# This matches repeatedly at the end of the line, so missing trailing fields are read as empty.
_END_OF_FIELD = r"(?:,|\z)"
_SKIP_FIELD = f'(?:(?:(?:"[^"]*")++|{_UNQUOTED_FIELD}){_END_OF_FIELD})'
_CAPTURE_FIELD = f'(?:"({_QUOTED_CONTENT})"|({_UNQUOTED_FIELD})){_END_OF_FIELD}'
_EVEN_QUOTES_TO_END = r'[^"]*+(?:"[^"]*"[^"]*)*+\z'
# With an odd number of quotes, all text up to the first one belongs to the first field.
_UNPAIRED_QUOTE = r'(?:[^"]*+")??'
# No field can contain this string: if two commas have one quote between them, one of them is a delimiter.
_CAPTURE_DELIMITER = '<,",>'


def extract_fields_lenient(line: Column, positions: Sequence[int]) -> Column:
    """Return an array of the raw fields at the given 0-based positions.

    An extra trailing element is non-empty if any field after the last position is non-empty.
    If the line has too few fields, all elements are empty.
    """
    sorted_positions = sorted(positions)
    fields = ",".join(
        f"({_LENIENT_FIELD})" if n in positions else _LENIENT_FIELD
        for n in range(sorted_positions[-1] + 1)
    )
    pattern = (
        rf"(?s)\A(?:{_UNPAIRED_QUOTE}{fields},*+(?={_EVEN_QUOTES_TO_END})(.?).*|.*)"
    )
    groups = [*(sorted_positions.index(n) + 1 for n in positions), len(positions) + 1]
    return _extract_groups(line, F.lit(pattern), [f"${group}" for group in groups])


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line has balanced quotes and exactly ``count`` fields under lenient parsing."""
    return line.rlike(rf"\A{_LENIENT_FIELD}(?:,{_LENIENT_FIELD}){{{count - 1}}}+\z")


def has_odd_quotes(line: Column) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    return ~line.rlike(rf"\A{_EVEN_QUOTES_TO_END}")


def remove_quotes(field: Column) -> Column:
    """Remove all double quotes from the field."""
    return F.replace(field, F.lit(_QUOTE))


def is_well_formed(line: Column) -> Column:
    """Check whether the line is valid under strict parsing, regardless of its field count."""
    return line.rlike(rf"\A{_SKIP_FIELD}*+\z")


def split_fields_strict(line: Column) -> Column:
    """Split a well-formed line into fields, stripping their enclosing quotes."""
    field_pattern = f'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(field_pattern), 1)


def compute_field_gaps(sorted_positions: Column, count: int) -> Column:
    """Return the number of fields to skip before each ascending 1-based position, zero-padded to length ``count``."""
    gaps = F.transform(
        sorted_positions,
        lambda pos, n: pos - F.coalesce(F.get(sorted_positions, n - 1), F.lit(0)) - 1,
    )
    return F.concat(
        gaps.cast("array<int>"),
        F.array_repeat(F.lit(0), count - F.size(sorted_positions)),
    )


def extract_fields_strict(line: Column, gaps: Column, count: int) -> Column:
    """Return an array of ``count`` fields without enclosing quotes, skipping ``gaps[n]`` fields before the nth.

    An extra trailing element is non-empty if the line is malformed. The gaps are a column because
    each file has its own header; Spark recompiles the pattern only when they change.
    """
    skip = f"{_SKIP_FIELD}{{"
    capture = f"}}+{_CAPTURE_FIELD}"
    prefix = rf"(?s)\A(?:{skip}"
    suffix = rf"{capture}{_SKIP_FIELD}*+\z|(.).*)"
    pattern = F.concat(
        F.lit(prefix),
        F.concat_ws(capture + skip, gaps.cast("array<string>")),
        F.lit(suffix),
    )
    field_group_refs = [f"${2 * n + 1}${2 * n + 2}" for n in range(count)]
    return _extract_groups(line, pattern, [*field_group_refs, f"${2 * count + 1}"])


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a strictly parsed field, and convert an empty field to null."""
    return F.when(field != "", F.replace(field, F.lit(_QUOTE * 2), F.lit(_QUOTE)))


def _extract_groups(line: Column, pattern: Column, group_refs: Sequence[str]) -> Column:
    """Extract several capture groups (such as '$1') in one match. ``regexp_extract`` would match once per group."""
    return F.split(
        F.regexp_replace(line, pattern, F.lit(_CAPTURE_DELIMITER.join(group_refs))),
        _CAPTURE_DELIMITER,
    )
