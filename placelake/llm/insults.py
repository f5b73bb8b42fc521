"""Extend the blocklist of the ``insults`` rule to a corpus's own languages using documents labelled as toxic."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    desc,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    zeroifnull,
)

from placelake.lake.scratch import materialize, scratch_scope
from placelake.llm.rows import hash_to_uniform, texts
from placelake.operators.joins import MaterializedLookup
from placelake.operators.ranking import first_row

SAMPLE_SIZE = 10_000
MAX_TERMS = 5_000
MIN_DOCUMENTS = 5

_MIN_ODDS, _MIN_LIFT = 4, 20
_MAX_TERM_LENGTH = 64


def learn_toxic_terms(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_TERMS,
    min_documents: int = MIN_DOCUMENTS,
    seed: int = 0,
) -> list[str]:
    """Return up to ``max_terms`` terms that indicate toxicity, from a hash-based sample of up to ``sample_size`` ids.

    ``labels`` has ``doc_id`` and ``toxic`` columns. A term is a run of letters, ignoring ASCII case. It must occur in
    at least ``min_documents`` toxic documents, in at least four toxic documents per non-toxic one, and at twenty
    times its non-toxic rate or more. Its context must also vary, so that duplicates of one toxic text do not add all
    of that text's rare words to the list.

    Null ids and labels are dropped, an id with conflicting labels counts as toxic, and a null text has no terms. The
    result is empty unless both classes are present. Frequency ties are broken alphabetically, and other columns are
    ignored.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "boolean(toxic) AS toxic"
    ).dropna()
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(hash_to_uniform(seed, "doc_id"))
    )
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    with scratch_scope():
        sample = materialize(
            texts(docs).join(broadcast(shuffled_labels.limit(sample_size)), "doc_id")
        )
        sample = sample.withColumn(
            "terms", regexp_extract_all(lowercase_text, lit(r"[a-z\P{ASCII}]+"), 0)
        )
        toxic_docs = materialize(_deduplicate_sample(sample.filter("toxic")))
        non_toxic_docs = sample.filter("NOT toxic")
        candidates = MaterializedLookup(
            _find_candidate_terms(toxic_docs, min_documents)
        )
        non_toxic_matches = candidates.join(
            non_toxic_docs.selectExpr("explode(array_distinct(terms)) AS term"),
            ["term"],
            "left_semi",
        )
        term_counts = candidates.rows.join(
            non_toxic_matches.groupBy("term").count(), "term", "left"
        )
        n_toxic = col("n_toxic")
        n_non_toxic = zeroifnull("count")
        has_min_lift = (
            n_toxic * non_toxic_docs.count()
            >= _MIN_LIFT * (n_non_toxic + 1) * toxic_docs.count()
        )
        toxic_terms = term_counts.filter(
            has_min_lift & (n_toxic >= _MIN_ODDS * n_non_toxic)
        )
        return [
            row.term
            for row in toxic_terms.orderBy(desc("n_toxic"), "term").take(max_terms)
        ]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Collect each term and its ``context`` hash into ``uses``, and deduplicate documents on their minimum hash."""
    context_sql = "xxhash64(get(terms, i - 1), term, get(terms, i + 1))"
    term_contexts = sample.selectExpr(
        "doc_id",
        f"transform(terms, (term, i) -> struct(term, {context_sql} AS context)) AS uses",
    )
    return first_row(
        term_contexts.withColumn("family", array_min("uses.context")),
        ["doc_id"],
        ["family"],
    )


def _find_candidate_terms(toxic_docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``term`` with mostly distinct contexts and a document count ``n_toxic >= min_documents``."""
    occurrences = toxic_docs.selectExpr("family", "inline(uses)").filter(
        length("term") <= _MAX_TERM_LENGTH
    )
    term_stats = occurrences.groupBy("term").agg(
        expr("count(DISTINCT family) AS n_toxic"),
        expr("2 * count(DISTINCT context) > count(*) AS varies"),
    )
    return term_stats.filter(col("varies") & (col("n_toxic") >= min_documents)).drop(
        "varies"
    )
