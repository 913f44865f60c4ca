"""Array and string expressions whose cost stays close to linear on very long values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregates of ``numbers``. ``combine`` must be associative with identity 0.

    Appending copies the array, so an input of length n is scanned in chunks of about sqrt(n) elements.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(values) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(values, start, chunk_size))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, zero, lambda acc, x: combine(acc, x)),
        )
        prefixes = F.slice(scan(totals, zero), 1, F.size(chunks))
        scanned = F.zip_with(
            chunks,
            prefixes,
            lambda chunk, prefix: F.slice(scan(chunk, prefix), 2, F.size(chunk)),
        )
        return F.concat(F.array(zero), F.flatten(scanned))

    return let(let(numbers, split_into_chunks), scan_chunks)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each (start, end) span of code point offsets.

    ``substring`` scans from the start of the string, so the text is first split into fixed-size pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            (span[field] / _PAGE_CHARS).cast("int") for field in ("start", "end")
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return page_text.substr(
            (span["start"] % _PAGE_CHARS + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        text_pages,
        lambda pages: F.transform(spans, lambda span: extract_span(pages, span)),
    )


def make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
