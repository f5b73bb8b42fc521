"""Fit the PII tagger to a corpus, and apply the patterns and tagger to whole documents without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from placelake.llm.batches import map_text_batches, iter_text_slices
from placelake.llm.pii.examples import generate_training_examples
from placelake.llm.pii.patterns import pattern_spans
from placelake.llm.pii.tagger import Tagger
from placelake.llm.rows import hash_to_uniform, texts, sanitize_text

SAMPLE_SIZE = 1200
PASSAGE_CHARS = 400
MIN_CONFIDENCE = 0.8

_FINDINGS_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"

Finding = tuple[str, int, int, bool]


def fit_tagger(
    docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    passage_chars: int = PASSAGE_CHARS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on synthetic entities inserted into corpus passages, whose own words serve as negative examples.

    One passage of ``passage_chars`` is taken from each of at most ``sample_size`` documents, sampled by hash. This
    bounds training cost and model size. To train on hand-labelled spans, call ``Tagger.train`` instead.
    """
    sample_key = hash_to_uniform(seed, "doc_id", "text")
    # Pre-filter so that each task does not send a full sample of its own to be merged.
    candidates = texts(
        docs.filter((col("text") != "") & (sample_key * docs.count() < 2 * sample_size))
    )
    start = 1 + pmod(xxhash64("text"), greatest(length("text") - passage_chars, lit(1)))
    sampled = candidates.select(
        sample_key.alias("lot"), substring("text", start, passage_chars)
    )
    passages = [passage for _, passage in sampled.orderBy("lot").take(sample_size)]
    return Tagger.train(*generate_training_examples(passages, sample_size, seed))


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None = None, confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``, sorted by start offset.

    A span has ``kind``, ``start``, ``end`` (in code points, end exclusive) and ``by_pattern``. Patterns detect
    ``email``, ``ip``, ``card`` and ``phone``; spans of different kinds may overlap, and are listed in that order when
    they share a start. The tagger, fitted to ``docs`` by default, adds each ``name``, ``phone``, ``account`` and
    ``secret`` outside those spans whose probability is at least ``confidence``.

    Every row gets a result, even if its id is null or duplicated. A null or empty text has no spans, a long text is
    tagged as a single graph, empty input gives empty output, and other columns are ignored.
    """
    tagger = tagger or fit_tagger(docs)

    def detect_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "spans": _detect_spans(batch["text"].to_pylist(), tagger, confidence),
        }

    return map_text_batches(texts(docs), detect_batch, _FINDINGS_SCHEMA)


def redact(
    docs: DataFrame, tagger: Tagger | None = None, confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows are kept, null text stays null, and
    other columns are unchanged.
    """
    tagger = tagger or fit_tagger(docs)

    @arrow_udf("string")
    def redact_udf(contents: pa.Array) -> pa.Array:
        batches = (
            contents[row_slice].to_pylist() for row_slice in iter_text_slices(contents)
        )
        redacted_batches = (
            list(map(_mask_spans, batch, _detect_spans(batch, tagger, confidence)))
            for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(batch, pa.string()) for batch in redacted_batches]
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), redact_udf(sanitize_text()))
    )


def _detect_spans(
    contents: list[str], tagger: Tagger, confidence: float
) -> list[list[Finding]]:
    regex_spans_by_doc = list(map(pattern_spans, contents))
    return [
        sorted(
            [(*span, True) for span in regex_spans]
            + [(*span, False) for span in tagger_spans],
            key=lambda span: span[1],
        )
        for regex_spans, tagger_spans in zip(
            regex_spans_by_doc, tagger.tag(contents, regex_spans_by_doc, confidence)
        )
    ]


def _mask_spans(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
