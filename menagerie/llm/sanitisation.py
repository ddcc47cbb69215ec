"""Information-theoretic PII sanitisation (Sanchez and Batet, 2016) using native Spark operators.

Every direct identifier is a protected entity. Masking it is not enough if a co-occurring term
reveals it, as a rare surname may reveal an address. A term *discloses* the fraction

    PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

of an entity's information content, with probabilities estimated from corpus-wide document
frequencies. A term above the disclosure threshold is generalised, or redacted if its
generalisation also exceeds the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
)

from menagerie.functions.binding import let
from menagerie.llm.corpus import (
    text_hash,
    drop_null_ids,
    select_texts,
    join_annotations,
)
from menagerie.llm.identifiers import KINDS, find_identifiers
from menagerie.llm.spans import find_spans, replace_spans
from menagerie.operators.frames import with_computed_column
from menagerie.operators.sieve import split_by_bloom_filter
from menagerie.operators.skew import join_weighted
from menagerie.sources.scratch import WorkingTables

REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that pose a disclosure risk.

    A document contains a term if it appears anywhere in the text outside an identifier. A term is
    risky if it co-occurs with an entity in at least ``min_support`` documents and its disclosure
    exceeds ``threshold``. It is then generalised to its first ``stem_length`` characters plus an
    asterisk in every document that contains it, including those with no identifiers.
    """

    threshold: float = 0.9
    min_support: int = 3
    stem_length: int = 3


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans`` (start, end, kind, replacement) and ``sanitised_text`` to the documents.

    Spans are ordered by start and then by kind. Identifier spans may overlap; ``term`` spans never
    do. Null or empty text has no spans and is unchanged, and long texts are searched in full.
    Duplicate rows count as separate documents and get the same result. Rows with a null ``doc_id``
    are dropped. Existing columns with the output names are replaced and all others are preserved;
    empty input gives empty output.
    """
    docs = drop_null_ids(docs)
    corpus = select_texts(docs)
    with WorkingTables(docs.sparkSession) as tables:
        pii_docs = _mask_identifiers(corpus).filter(size("found") > 0)
        pii_docs = tables.store(
            pii_docs.withColumn("row", monotonically_increasing_id())
        )
        risky_terms = tables.store(_find_risky_terms(tables, corpus, pii_docs, policy))
        spans_by_doc = tables.keep(
            _find_identifier_spans(pii_docs)
            .union(_find_term_spans(tables, corpus, pii_docs, risky_terms, policy))
            .groupBy("doc_id", "edition")
            .agg(sort_array(collect_set("span")).alias("spans"))
        )

    def build_output(annotation: Column) -> Column:
        spans = transform(annotation["spans"], lambda span: span.dropFields("rank"))
        text = replace_spans(
            col("text"), annotation["spans"], lambda span, _: span["replacement"]
        )
        return struct(
            coalesce(spans, array()).alias("spans"), text.alias("sanitised_text")
        )

    return join_annotations(
        docs, spans_by_doc, {"edition": text_hash()}, build_output, sparse=True
    )


def _mask_identifiers(corpus: DataFrame) -> DataFrame:
    """Return identifier spans as ``found``, and the text with them blanked out as ``rest``."""
    annotated = with_computed_column(corpus, "found", find_identifiers(col("text")))
    masked_text = replace_spans(
        col("text"), col("found"), lambda _, n: repeat(lit(" "), n)
    )
    return annotated.select("doc_id", text_hash(), "found", masked_text.alias("rest"))


def _get_masked_texts(corpus: DataFrame, pii_docs: DataFrame) -> DataFrame:
    """Return masked text as ``rest``, rescanning only documents that may be in ``pii_docs``."""
    candidate_docs, clean_docs = split_by_bloom_filter(corpus, pii_docs, ["doc_id"])
    return (
        _mask_identifiers(candidate_docs)
        .drop("found")
        .union(clean_docs.select("doc_id", text_hash(), "text"))
    )


def _find_risky_terms(
    tables: WorkingTables,
    corpus: DataFrame,
    pii_docs: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Find terms and generalisations (term, term_docs) that exceed the threshold for any entity.

    Entities and terms that cannot reach the minimum support or the disclosure threshold are pruned
    before they are joined.
    """
    total_docs = lit(corpus.count())

    def count_with_min_support(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts = df.groupBy(keys).agg(count("*").alias(count_col))
        return counts.filter(col(count_col) >= policy.min_support)

    def can_reach_threshold(shared_docs: Column) -> Column:
        # Upper bound on the term's document frequency, assuming the entity always co-occurs with
        # it. The tolerance prevents rounding errors from pruning borderline terms.
        max_term_docs = total_docs * F.pow(shared_docs / total_docs, policy.threshold)
        return col("term_docs") <= max_term_docs * (1 + 1e-9)

    entity_keys = transform(
        "found", lambda span: concat_ws(":", span["kind"], span["value"])
    )
    mentions = pii_docs.select(
        "row", explode(array_distinct(entity_keys)).alias("entity")
    )
    entities = tables.store(count_with_min_support(mentions, ["entity"], "entity_docs"))
    mentions = tables.store(
        join_weighted(mentions, entities, ["entity"], "entity_docs")
    )

    terms = explode(_with_generalisations(_words(), policy)).alias("term")
    context_terms = split_by_bloom_filter(pii_docs, mentions, ["row"])[0].select(
        "row", terms
    )
    candidates = tables.store(
        count_with_min_support(context_terms, ["term"], "exposed_docs")
    )
    occurrences, _ = split_by_bloom_filter(
        _get_masked_texts(corpus, pii_docs).select(terms), candidates, ["term"]
    )
    max_shared_docs = least(
        "exposed_docs", lit(entities.agg(F.max("entity_docs")).first()[0])
    )
    rare_terms = tables.store(
        count_with_min_support(occurrences, ["term"], "term_docs")
        .join(candidates.hint("merge"), "term")
        .filter(can_reach_threshold(max_shared_docs))
    )

    context_terms = join_weighted(
        split_by_bloom_filter(context_terms, rare_terms, ["term"])[0],
        rare_terms,
        ["term"],
        "exposed_docs",
    )
    pairs = join_weighted(
        context_terms,
        mentions,
        ["row"],
        "count",
        weights=mentions.groupBy("row").count(),
    ).filter(can_reach_threshold(col("entity_docs")))
    pairs = count_with_min_support(
        pairs, ["entity", "entity_docs", "term", "term_docs"], "pair_docs"
    )
    information_content = log(total_docs / col("entity_docs"))
    mutual_information = log(col("pair_docs") / col("term_docs")) + information_content
    disclosure = try_divide(mutual_information, information_content)
    return (
        pairs.filter(disclosure > policy.threshold)
        .select("term", "term_docs")
        .distinct()
    )


def _find_identifier_spans(pii_docs: DataFrame) -> DataFrame:
    placeholder = concat(lit("["), upper("kind"), lit("]"))
    identifiers = pii_docs.select("doc_id", "edition", inline("found"))
    return identifiers.select(
        "doc_id", "edition", _make_span(col("rank"), col("kind"), placeholder)
    )


def _find_term_spans(
    tables: WorkingTables,
    corpus: DataFrame,
    pii_docs: DataFrame,
    risky_terms: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Find all risky term spans, computing offsets only for documents that may contain one."""
    generalised = risky_terms.withColumn(
        "broader", _generalise_term(col("term"), policy)
    )
    generalised_with_risk = join_weighted(
        generalised,
        risky_terms.toDF("broader", "broader_docs"),
        ["broader"],
        "broader_docs",
        "left",
    )
    replacement = when(col("broader_docs").isNull(), col("broader")).otherwise(
        REDACTION_PLACEHOLDER
    )
    replacements = tables.store(
        generalised_with_risk.select(
            "term", "term_docs", replacement.alias("replacement")
        )
    )

    words = _get_masked_texts(corpus, pii_docs).select(
        "doc_id", explode(_words()).alias("word")
    )
    candidate_words, _ = split_by_bloom_filter(
        words.withColumn("term", lower("word")), replacements, ["term"]
    )
    candidate_docs, _ = split_by_bloom_filter(
        corpus, tables.store(candidate_words.select("doc_id").distinct()), ["doc_id"]
    )
    spans = inline(find_spans(col("rest"), _TERM_PATTERN))
    term_spans = _get_masked_texts(candidate_docs, pii_docs).select(
        "doc_id", "edition", spans
    )
    candidate_spans, _ = split_by_bloom_filter(
        term_spans.withColumn("term", lower("value")), replacements, ["term"]
    )
    return join_weighted(candidate_spans, replacements, ["term"], "term_docs").select(
        "doc_id",
        "edition",
        _make_span(lit(len(KINDS)), lit("term"), col("replacement")),
    )


def _make_span(rank: Column, kind: Column, replacement: Column) -> Column:
    fields = ("start", rank.alias("rank"), "end", kind.alias("kind"))
    return struct(*fields, replacement.alias("replacement")).alias("span")


def _words() -> Column:
    return array_distinct(regexp_extract_all("rest", lit(_TERM_PATTERN), 0))


def _with_generalisations(words: Column, policy: DisclosurePolicy) -> Column:
    def add_generalisations(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: _generalise_term(term, policy))
        )

    return let(transform(words, lambda word: lower(word)), add_generalisations)


def _generalise_term(term: Column, policy: DisclosurePolicy) -> Column:
    """Truncate a term longer than ``stem_length`` and append ``*``; leave others unchanged."""
    stem = concat(substring(term, 1, policy.stem_length), lit("*"))
    return when(length(term) > policy.stem_length, stem).otherwise(term)
