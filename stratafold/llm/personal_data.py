"""Information-theoretic sanitisation (Sánchez and Batet, 2016), in built-in functions only.

The protected entities are the identifiers that patterns find: each address or number is one.
Masking them is not enough if other words of the text give them away, such as a rare name that the
corpus only ever shows beside one address. A term's disclosure of an entity is

    PMI(entity, term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity),

with chances counted over all documents. It is 1 if the term identifies the entity and 0 if it
says nothing. In the documents that name the entity, terms above one threshold are generalised to
their class, and terms above a higher one are removed.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    exp,
    explode,
    flatten,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stratafold.llm.expressions import (
    WORD_PATTERN,
    extract_substrings,
    let,
    prefix_scan,
    words,
)
from stratafold.llm.frames import Counted
from stratafold.scratch import stage, stage_with_totals

TERM_KIND = "term"


@dataclass(frozen=True)
class EntityType:
    """A kind of protected entity: the leftmost matches of `pattern` that pass `is_valid`.

    Every match holds a character of the class `cue`, so texts without one are not searched.
    """

    name: str
    pattern: str
    cue: str
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    parts = split(value, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_card(value: Column) -> Column:
    def luhn_term(character: Column, place: Column) -> Column:
        weighted = character.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The look-behinds and possessive repeats change no match. They keep the search linear, and off the
# stack, in long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ip),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", "0-9", _is_card),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", "0-9", _is_phone),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how much a term may disclose.

    A term occurs with an entity if a document holds both, however far apart. It must do so in
    `min_contexts` different texts, since one text is no evidence however often it is copied.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    generalise_from: float = 0.75
    remove_from: float = 0.95
    min_contexts: int = 3


def redact_personal_data(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Rewrite the text of every row and add the `spans` that were changed.

    An entity becomes its kind, as in `[EMAIL]`, and a generalised term `[NAME]`, `[NUMBER]` or
    `[WORD]`. A span has `kind`, `start` and `end`: code points of the original text, the end
    excluded. Spans are ordered by start and then as the policy lists their kinds. Those of
    different kinds may overlap, but a term never overlaps an entity. A document without an entity
    is never changed or shuffled.

    Null and empty texts stay as they are, with no spans, and texts of any length are searched
    whole. No id is needed: repeated rows stay repeated and count as documents. An empty table
    gives an empty result. Other columns pass through, except an earlier `spans`.
    """
    text = col("row")[text_column].cast("string")
    rows = docs.select(struct("*").alias("row"))
    is_exposed = _has_entity(text, policy.kinds)
    exposed = stage(
        rows.where(is_exposed).select(
            "row",
            _find_entity_spans(text, policy.kinds).alias("entities"),
            monotonically_increasing_id().alias("document"),
        )
    )
    texts = exposed.select("document", "entities", text.alias("text"))
    mentions = stage(_extract_mentions(texts))
    disclosures = _score_disclosures(
        texts, mentions, rows.select(text.alias("text")), policy
    )
    revealing = Counted.stage(
        disclosures.where(col("disclosure") >= policy.generalise_from)
    )

    spans = col("entities")
    if revealing.count:
        exposed = exposed.join(
            _find_term_spans(texts, mentions, revealing, policy), "document", "left"
        )
        spans = sort_array(concat(spans, coalesce("terms", array())))
    reported = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    rewritten = let(spans, lambda ordered: _rewrite(text, ordered))

    def result(part: DataFrame, new_text: Column, new_spans: Column) -> DataFrame:
        changed = part.select("row", new_text.alias("text"), new_spans.alias("spans"))
        row = (
            col("row")
            .withField(text_column, col("text"))
            .withField("spans", col("spans"))
        )
        return changed.select(row.alias("row")).select("row.*")

    untouched = result(rows.where(~is_exposed), text, array())
    return result(exposed, rewritten, reported).union(untouched)


def _extract_candidates(text: Column, kind: EntityType) -> Column:
    return regexp_extract_all(text, lit(kind.pattern), 0)


def _has_entity(text: Column, kinds: Sequence[EntityType]) -> Column:
    def has(kind: EntityType) -> Column:
        return exists(
            _extract_candidates(text, kind), lambda value: kind.is_valid(value)
        )

    cues = "".join(sorted({kind.cue for kind in kinds}))
    return when(text.rlike(f"[{cues}]"), array_max(array(*map(has, kinds)))).otherwise(
        False
    )


def _find_match_spans(
    text: Column, kind: EntityType, rank: int, offset: Column | int = 0
) -> Column:
    """The valid matches of one kind. Their places follow from the lengths of what lies between."""

    def span(value: Column, end: Column) -> Column:
        return struct(
            (end + offset - length(value)).alias("start"),
            lit(rank).alias("rank"),
            (end + offset).alias("end"),
            lit(kind.name).alias("kind"),
            value.alias("value"),
            lit(f"[{kind.name.upper()}]").alias("replacement"),
        )

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = F.slice(prefix_scan(steps, operator.add), 2, size(values))
        valid = F.filter(
            zip_with(values, ends, span), lambda one: kind.is_valid(one["value"])
        )
        return when(size(values) > 0, valid).otherwise(array())

    return let(_extract_candidates(text, kind), located)


def _find_entity_spans(text: Column, kinds: Sequence[EntityType]) -> Column:
    return sort_array(
        concat(
            *(_find_match_spans(text, kind, rank) for rank, kind in enumerate(kinds))
        )
    )


def _gaps_between_spans(text: Column, spans: Column) -> Column:
    """The `start` and `end` of the text before each of the ordered `spans`, and after the last."""

    def gap(covered: Column, start: Column) -> Column:
        return struct(covered.alias("start"), greatest(covered, start).alias("end"))

    starts = array_append(spans["start"], length(text))
    return zip_with(prefix_scan(spans["end"], greatest), starts, gap)


def _rewrite(text: Column, spans: Column) -> Column:
    """Swap each of the ordered `spans` for its replacement, unless earlier ones cover it."""

    def rewritten(gaps: Column) -> Column:
        replacements = zip_with(
            gaps,
            spans,
            lambda gap, span: when(span["end"] > gap["start"], span["replacement"]),
        )
        parts = zip_with(
            extract_substrings(text, gaps),
            replacements,
            lambda kept, new: array(kept, new),
        )
        return array_join(flatten(parts), "")

    return let(_gaps_between_spans(text, spans), rewritten)


def _entity_key(span: Column) -> Column:
    """The same entity in any spelling of its case, spaces, brackets and hyphens."""
    return xxhash64(span["kind"], translate(lower(span["value"]), " ()-", ""))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Each `entity` of each `document` once, with the hash of the whole text as its `wording`."""
    entities = array_distinct(transform("entities", _entity_key))
    return texts.withColumn("wording", xxhash64("text")).select(
        "document", "wording", explode(entities).alias("entity")
    )


def _collect_entity_contexts(mentions: DataFrame, min_contexts: int) -> DataFrame:
    """One `document` and its number of `copies` for each text of each `entity` in enough texts.

    `with_entity` counts all its documents. Entities of the very same documents are disclosed alike,
    so one stands for all, and a long list of addresses is paired with its terms only once.
    """
    versions = stage(
        mentions.groupBy("entity", "wording").agg(
            F.min("document").alias("document"), count("*").alias("copies")
        )
    )
    entities = stage(
        versions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("contexts"),
            bit_xor("wording").alias("wordings"),
        )
        .where(col("contexts") >= min_contexts)
        .groupBy("with_entity", "wordings")
        .agg(F.min("entity").alias("entity"))
        .drop("wordings")
    )
    return versions.drop("wording").join(entities, "entity")


def _explode_term_hashes(found: Column) -> Column:
    return explode(transform(array_distinct(found), lambda word: xxhash64(word)))


def _find_adjacent_words(text: Column, entities: Column) -> Column:
    """The words that stand alone only once the identifier that they touch is masked."""
    between = flatten(
        transform(extract_substrings(text, _gaps_between_spans(text, entities)), words)
    )
    return array_except(between, words(text))


def _score_disclosures(
    texts: DataFrame, mentions: DataFrame, corpus: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """The `disclosure` of each `entity` by each `term` that could reach the lower threshold."""
    text, documents = col("text"), corpus.count()
    information = log(documents / col("with_entity"))
    # As with_both <= with_entity, a term in more documents than this stays below the threshold.
    ceiling = col("with_entity") * exp(information * (1 - policy.generalise_from)) + 1
    staged = stage_with_totals(
        _collect_entity_contexts(mentions, policy.min_contexts).withColumn(
            "ceiling", ceiling
        ),
        total="count(*)",
        highest="max(ceiling)",
    )
    evidence = Counted(staged.rows, staged.totals["total"])
    if not evidence.count:
        return texts.sparkSession.range(0).selectExpr(
            "id entity", "id term", "0D disclosure"
        )

    attached = _find_adjacent_words(text, col("entities"))
    terms = Counted.stage(
        corpus.select(_explode_term_hashes(words(text)).alias("term"))
        .union(texts.select(_explode_term_hashes(attached)))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .where(col("with_term").between(policy.min_contexts, staged.totals["highest"]))
    )
    remaining = log(col("with_term") / col("with_both"))
    return (
        texts.join(evidence.for_join("document"), "document", "left_semi")
        .select(
            "document",
            _explode_term_hashes(concat(words(text), attached)).alias("term"),
        )
        .join(terms.for_join("term", "with_term"), "term")
        .join(evidence.for_join(*evidence.rows.columns), "document")
        .where("with_term <= ceiling")
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("contexts"))
        .where(col("contexts") >= policy.min_contexts)
        .select(
            "entity",
            "term",
            (1 - try_divide(remaining, information)).alias("disclosure"),
        )
    )


def _find_term_spans(
    texts: DataFrame, mentions: DataFrame, revealing: Counted, policy: RedactionPolicy
) -> DataFrame:
    """Per `document`, every occurrence of the `terms` that disclose one of its own entities."""
    text, span = col("text"), col("span")

    def terms_in(gap: Column, part: Column) -> Column:
        return _find_match_spans(
            part,
            EntityType(TERM_KIND, WORD_PATTERN, cue=""),
            len(policy.kinds),
            gap["start"],
        )

    own_terms = let(
        _gaps_between_spans(text, col("entities")),
        lambda gaps: flatten(zip_with(gaps, extract_substrings(text, gaps), terms_in)),
    )
    named = Counted.stage(
        mentions.join(revealing.for_join("entity"), "entity", "left_semi").drop(
            "wording"
        )
    )
    occurrences = stage(
        texts.join(named.for_join("document"), "document", "left_semi")
        .select("document", explode(own_terms).alias("span"))
        .withColumn("term", xxhash64(lower(span["value"])))
        .join(revealing.for_join("term"), "term", "left_semi")
    )
    worst = (
        occurrences.select("document", "term")
        .distinct()
        .join(revealing.for_join("term", "entity", "disclosure"), "term")
        .join(named.for_join("document", "entity"), ["document", "entity"], "left_semi")
        .groupBy("document", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    replacement = (
        when(col("disclosure") >= policy.remove_from, "")
        .when(span["value"].rlike(r"^\p{Lu}"), "[NAME]")
        .when(span["value"].rlike(r"^\p{N}+$"), "[NUMBER]")
        .otherwise("[WORD]")
    )
    return stage(
        occurrences.join(worst, ["document", "term"])
        .groupBy("document")
        .agg(collect_list(span.withField("replacement", replacement)).alias("terms"))
    )
