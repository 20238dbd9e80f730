"""Text expressions: trimming, normalising and offset arithmetic.

All offsets in the library count Unicode code points, 0-based and end
exclusive, which is what Spark's ``length`` and ``substring`` count.
Java regular expressions work on UTF-16 internally, so offsets are never
taken from regex positions; they are sums of piece lengths instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blank around headings, pieces and labels.
BLANK = " \t\r\n"
# Characters trimmed around a line's heading key (the line holds no LF).
LINE_BLANK = " \t\r"
# A word token: a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Characters of a block of a long text.
BLOCK = 2048
# Numbers that are summed up one after the other before their sum is passed on.
STRETCH = 16
# One sentence piece: shortest prefix ending in terminal punctuation plus
# following blanks, in a line feed, or at the end of the text.
SENTENCE_PIECE_PATTERN = r"(?s).*?(?:[.!?][ \t\r\n]+|\n|\z)"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: str | Column, chars: str = BLANK) -> Column:
    """Remove the given characters from both ends."""
    return F.trim(col_or(c), F.lit(chars))


def normalise_key(c: str | Column, chars: str = BLANK) -> Column:
    """Trim blanks and lower-case (Unicode lower case)."""
    return F.lower(trim_chars(c, chars))


def line_heading_key(line: Column) -> Column:
    """A line's heading key: text before the first ':', trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(line, ":", 1), F.lit(LINE_BLANK)))


def span_text(text: Column, begin: Column, end: Column) -> Column:
    """Substring of ``text`` between 0-based code-point offsets."""
    return F.substring(text, begin + 1, end - begin)


def tail_from(text: Column, begin: Column) -> Column:
    """Everything from the 0-based offset ``begin`` to the end."""
    return F.substr(text, begin + 1)


def text_blocks(text: Column) -> Column:
    """``text`` cut into blocks of ``BLOCK`` characters, for many cuts of one long text."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")),
                       lambda i: F.substring(text, i * BLOCK + 1, F.lit(BLOCK)))


def cut_blocks(blocks: Column, begin: Column, end: Column) -> Column:
    """The text between two offsets.  Reads only the blocks it lies in, so the cost of a
    cut does not grow with its place in the text, as that of ``substring`` does."""
    first = F.floor(begin / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.substring(near, begin - first * BLOCK + 1, end - begin)


def lstrip_len(piece: Column, chars: str = BLANK) -> Column:
    """Number of leading characters from ``chars``."""
    return F.length(piece) - F.length(F.ltrim(piece, F.lit(chars)))


def rstrip_len(piece: Column, chars: str = BLANK) -> Column:
    """Length after removing trailing characters from ``chars``."""
    return F.length(F.rtrim(piece, F.lit(chars)))


def joined_length(texts: Column) -> Column:
    """Number of characters of all texts of an array."""
    return F.length(F.array_join(texts, ""))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def running_sums(items: Column, size: Callable[[Column], Column], levels: int = 3) -> Column:
    """For every item of an array, the sum of the sizes up to and including its own.

    Appending to an array copies it, so summing up a long array one by one would be quadratic.
    Sums run over stretches of ``STRETCH`` items instead, then over the totals of the stretches in
    the same way.  No row leaves its task and nothing is sorted."""
    def one_by_one(sizes: Column) -> Column:
        return F.aggregate(sizes, F.array(F.lit(0)).cast("array<int>"), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
                           lambda sums: F.slice(sums, F.lit(2), F.size(sums)))

    def in_stretches(sizes: Column, levels: int) -> Column:
        if not levels:
            return one_by_one(sizes)
        firsts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(STRETCH))
        stretches = F.transform(firsts, lambda first: one_by_one(F.slice(sizes, first, F.lit(STRETCH))))
        return bound(stretches, lambda parts: F.flatten(F.zip_with(
            parts, bound(F.transform(parts, lambda part: F.coalesce(F.try_element_at(part, F.lit(-1)), F.lit(0))),
                         lambda totals: F.zip_with(in_stretches(totals, levels - 1), totals, lambda end, total: end - total)),
            lambda part, before: F.transform(part, lambda end: end + before))))

    return bound(F.transform(items, size), lambda sizes: in_stretches(sizes, levels))
