"""License text detection using n-gram diagonal voting.

Each document's word n-grams are joined to the template n-grams. Each hit votes for its diagonal, the implied start
position of the template. Insertions and deletions spread a match over neighbouring diagonals, so these are merged
into bands. Bands with enough votes are then verified by word-level alignment. One edit affects at most n of a
template's n-grams, so the vote threshold never rejects a match within the allowed edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.alignment import find_fuzzy_matches
from riskweave.llm.batches import list_array, iter_text_blocks
from riskweave.llm.frames import (
    broadcast_if_small,
    text_as_binary,
    keyed_schema,
    row_key,
    materialize,
    join_lookup,
)
from riskweave.llm.license_templates import TEMPLATES, Template
from riskweave.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from riskweave.runtime import ship_package
from riskweave.sources.tables import create_small_dataframe

MAX_TEMPLATE_WORDS = 1_000_000
_MAX_NGRAM_SIZE = 4

_MATCH = pa.struct(
    {
        "start": "int64",
        "end": "int64",
        "template": "int32",
        "label": "string",
        "similarity": "double",
    }
)
_SCAN_SCHEMA = "n_words long, matches array<struct<start: long, end: long, template: int, label: string, similarity: double>>"


@dataclass(frozen=True)
class _CompiledTemplate:
    label: str
    words: list[bytes]
    max_edits: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their sorted distinct ``labels`` and ``score`` (max similarity, or 0).

    Each match has start and exclusive end word offsets, the template's index and label, and a similarity of
    1 - edits / template word count. Matches are sorted, and matches of different templates may overlap. Words are
    runs of digits, ASCII letters (case-insensitive) and non-ASCII characters.

    Null and empty texts have no words or matches. Long texts are not truncated. Duplicate rows get the same
    result, and null or duplicate ids are allowed. Empty input returns no rows. Other columns pass through unless
    overwritten by an output column.
    """
    words = Words(
        [template.text.encode() for template in templates], ALPHANUMERIC_LOWER_TABLE
    )
    compiled_templates = [
        _CompiledTemplate(
            template.label,
            words.spelled(start, end),
            int(template.max_edit_share * (end - start) + 1e-9),
        )
        for template, start, end in zip(templates, words.offsets, words.offsets[1:])
    ]
    if not 0 < words.offsets[-1] <= MAX_TEMPLATE_WORDS or any(
        compiled.max_edits >= len(compiled.words) for compiled in compiled_templates
    ):
        raise ValueError(
            f"Templates need more words than edits each, and 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    ship_package(docs.sparkSession)
    key = row_key(id_col, text_col)
    text = text_as_binary(text_col)
    bands = materialize(
        _find_candidate_bands(
            docs.select(key.alias("key"), text.alias("text")), words, compiled_templates
        ),
        "license-bands",
    )

    @F.arrow_udf(_SCAN_SCHEMA)
    def verify_udf(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return _verify_candidates(texts, candidates, compiled_templates)

    scanned_docs = join_lookup(
        docs,
        key,
        broadcast_if_small(bands),
        lambda match: verify_udf(text, match["bands"]),
    )
    return scanned_docs.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)),
        }
    )


def _find_candidate_bands(
    texts: DataFrame, words: Words, templates: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Return each document's candidate ``bands`` as (template index, first diagonal, last diagonal) structs."""
    # Use the largest n-gram size that leaves every template at least one intact n-gram after its allowed edits.
    ngram_size = min(
        _MAX_NGRAM_SIZE,
        *(len(template.words) // (template.max_edits + 1) for template in templates),
    )
    starts, hashes = words.ngrams(ngram_size)
    ngram_rows = []
    for start, ngram_hash, template_index in zip(
        starts.tolist(), hashes.view(np.int64).tolist(), words.owners[starts].tolist()
    ):
        template = templates[template_index]
        min_votes = (
            len(template.words) - ngram_size + 1 - ngram_size * template.max_edits
        )
        ngram_rows.append(
            (
                ngram_hash,
                template_index,
                start - int(words.offsets[template_index]),
                template.max_edits,
                min_votes,
            )
        )
    schema = "gram long, template int, offset int, max_edits int, min_votes int"
    template_ngrams = F.broadcast(
        create_small_dataframe(texts.sparkSession, ngram_rows, schema)
    )

    doc_ngrams = texts.mapInArrow(
        partial(_hash_ngrams, ngram_size), keyed_schema(texts, "grams array<long>")
    )
    diagonals = (
        doc_ngrams.select("key", F.posexplode("grams").alias("place", "gram"))
        .join(template_ngrams, "gram")
        .groupBy(
            "key",
            "template",
            "max_edits",
            "min_votes",
            (F.col("place") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.count("*").alias("votes"))
    )
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("opens", F.coalesce(gap > F.col("max_edits"), F.lit(True)))
        .withColumn("band", F.count_if("opens").over(diagonal_window))
        .groupBy("key", "template", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("first"),
            F.max("diagonal").alias("last"),
        )
        .where("votes >= min_votes")
        .groupBy("key")
        .agg(F.collect_list(F.struct("template", "first", "last")).alias("bands"))
    )


def _hash_ngrams(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, block in iter_text_blocks(batch["text"]):
            words = Words(block, ALPHANUMERIC_LOWER_TABLE)
            ngram_hashes = list_array(
                words.ngrams(size)[1].view(np.int64), words.ngram_offsets(size)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][offset : offset + len(block)],
                    "grams": ngram_hashes,
                }
            )


def _verify_candidates(
    texts: pa.Array, candidates: pa.Array, templates: Sequence[_CompiledTemplate]
) -> pa.Array:
    n_words, matches = [], []
    for offset, block in iter_text_blocks(texts):
        words = Words(block, ALPHANUMERIC_LOWER_TABLE)
        n_words += words.counts.tolist()
        for text_index, bands in enumerate(
            candidates[offset : offset + len(block)].to_pylist()
        ):
            matches.append(
                sorted(
                    {
                        match
                        for band in bands or ()
                        for match in _find_matches_in_band(
                            words, text_index, templates, **band
                        )
                    }
                )
            )
    columns = [pa.array(n_words, pa.int64()), pa.array(matches, pa.list_(_MATCH))]
    return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def _find_matches_in_band(
    words: Words,
    text: int,
    templates: Sequence[_CompiledTemplate],
    template: int,
    first: int,
    last: int,
) -> Iterator[tuple]:
    compiled = templates[template]
    start = max(first - compiled.max_edits, 0)
    end = min(last + len(compiled.words) + compiled.max_edits, words.counts[text])
    candidate_words = words.spelled(
        words.offsets[text] + start, words.offsets[text] + end
    )
    for match in find_fuzzy_matches(
        compiled.words, candidate_words, compiled.max_edits
    ):
        yield start + match.start, start + match.end, template, compiled.label, 1 - match.edits / len(
            compiled.words
        )
