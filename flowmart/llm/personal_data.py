"""Finding personal data by bootstrapped contextual extraction, in DataFrame operations only.

Fixed rules find seed entities. The words around them become lexical patterns, each with a slot for an
identifier. Patterns and identifiers form a graph that is scored in turns: a pattern earns confidence
for a kind from the identifiers of that kind in its slot, and passes it on to the unknown ones there. So
"call us on _" comes to find phone numbers in formats that no rule describes (after Agichtein and
Gravano, "Snowball", 2000).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from flowmart.llm.columns import (
    digest,
    let,
    record,
    prefix_scan,
    whole_text,
    with_struct_fields,
)
from flowmart.llm.spans import find_matches
from flowmart.operators.relational import lookup_join
from flowmart.sources.workspace import (
    make_unique_name,
    materialize,
    drop_scratch_tables,
    materialize_next_state,
)


class _Rule(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        scaled = digit.cast("int") * (1 + place % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_digits(value)), ""), weighted)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_digits(value)).between(14, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(10, 15)


# The seed formats. Possessive repeats and the guards against starting in mid-run change no match: they
# keep a very long run from overflowing the stack or taking quadratic time.
_RULES = {
    "email": _Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": _Rule(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": _Rule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _Rule(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
KINDS = tuple(_RULES)

# What can fill a slot: a token with a digit or an at sign, whose groups of digits may be set off by blanks.
_JOINERS = r"._@/#()\[\]+-"
_IDENTIFIER = (
    rf"(?<![\p{{L}}0-9{_JOINERS}])(?=[\p{{L}}{_JOINERS}]*?[0-9@])[+(#]?[\p{{L}}0-9]++"
    rf"(?:[{_JOINERS}]++[\p{{L}}0-9]++|(?<=[0-9])\)? \(?[0-9]++)*+"
)
_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_CHARS = 64
_Z_95 = 1.96


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `spans`: the `start`, `end` and `kind` of all personal data, and whether it was `learned`.

    Spans are ordered by start, then seeds first, then by kind as in `KINDS`. Seeds of different kinds may
    overlap; learned spans overlap nothing. A pattern is trusted once the share of one kind among its
    distinct identifiers is at least `min_confidence`, at the lower end of a 95% interval. So copies of a
    text are no evidence, and neither are a few chance neighbours.

    A null or empty text has no spans. Every row is kept, and a column named `spans` is replaced.
    """
    body = whole_text(text)
    may_hold_any = body.rlike("[0-9@]")
    # The text is left behind first, or it would be copied and hashed again for each of its slots.
    per_text = docs.filter(may_hold_any).select(
        inline(array(record(text_key=digest(body), slots=_find_candidates(body))))
    )
    slots = materialize(per_text.select("text_key", inline("slots")))
    discovered = discover_identifiers(slots, iterations, min_confidence).select(
        "identifier", "kind"
    )

    name = make_unique_name("learned")
    span = _sortable_span(col("start"), col("end"), col("kind"), learned=True)
    unknown = (
        slots.filter(col("kind").isNull())
        .select("text_key", "start", "end", "identifier")
        .distinct()
    )
    by_text = (
        unknown.join(discovered, "identifier")
        .groupBy("text_key")
        .agg(collect_list(span).alias("spans"))
    )
    learned = materialize(by_text.select(struct("text_key", "spans").alias(name)))
    drop_scratch_tables(slots)

    seeds = transform(
        _find_seed_matches(body),
        lambda seed: _sortable_span(
            seed["start"], seed["end"], seed["kind"], learned=False
        ),
    )
    # Seeds are found ahead of the join, so a text goes through it only if the caller still needs it.
    own = make_unique_name("seeds")
    seeded = with_struct_fields(
        docs,
        record(**{own: record(text_key=digest(body), spans=when(may_hold_any, seeds))}),
    )
    joined = seeded.join(learned, col(own)["text_key"] == col(name)["text_key"], "left")
    both = flatten(array_compact(array(col(own)["spans"], col(name)["spans"])))
    return with_struct_fields(joined, record(spans=sort_array(both)["span"])).drop(
        own, name
    )


def discover_identifiers(
    slots: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """The `identifier`, `kind` and `confidence` of what trusted patterns find, with the pattern it was `found_by`.

    `slots` has a row per occurrence, with its `identifier`, its `patterns` and, for a seed, its `kind`.
    An identifier counts as evidence in proportion to its confidence, but never for the pattern that found
    it. If patterns disagree, the most confident one decides, and then the last in alphabetical order.
    """
    links = materialize(
        slots.select("identifier", explode("patterns").alias("pattern")).distinct()
    )
    sizes = materialize(links.groupBy("pattern").agg(count("*").alias("size")))
    seeds = materialize(
        slots.filter(col("kind").isNotNull())
        .groupBy("identifier")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = seeds.withColumns({"confidence": lit(1.0), "found_by": lit("")})

    found = seeds.limit(0)
    for _ in range(iterations):
        evidence = links.join(seeds.unionByName(found), "identifier").filter(
            col("pattern") != col("found_by")
        )
        support = evidence.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        share = F.round(col("support") / col("size"), 9)
        trusted = support.join(sizes, "pattern").filter(
            _wilson_lower_bound(share, col("size")) >= min_confidence
        )
        offers = trusted.select(
            "pattern",
            record(confidence=share, kind=col("kind"), found_by=col("pattern")).alias(
                "offer"
            ),
        )
        unseen = lookup_join(links, offers, ["pattern"]).join(
            seeds, "identifier", "left_anti"
        )
        best = unseen.groupBy("identifier").agg(F.max("offer").alias("offer"))
        found = materialize_next_state(found, best.select("identifier", "offer.*"))
        if found.isEmpty():
            break
    drop_scratch_tables(links, sizes)
    return found


def _find_seed_matches(text: Column) -> Column:
    """The `matches` of all rules that pass their check, each with its `kind`."""

    def of_kind(kind: str, rule: _Rule) -> Column:
        valid = F.filter(
            find_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        return transform(valid, lambda match: match.withField("kind", lit(kind)))

    return concat(*(of_kind(kind, rule) for kind, rule in _RULES.items()))


def _find_candidates(text: Column) -> Column:
    """The seeds, and the identifiers of no known kind that overlap none of them, each with its patterns."""
    shaped = F.filter(
        find_matches(text, _IDENTIFIER),
        lambda match: length(match["value"]) >= _MIN_IDENTIFIER_CHARS,
    )
    unknown = transform(
        shaped, lambda match: match.withField("kind", lit(None).cast("string"))
    )

    def slot(match: Column) -> Column:
        identifier = digest(lower(match["value"]))
        patterns = _context_patterns(match["before"], match["after"])
        return record(
            start=match["start"],
            end=match["end"],
            kind=match["kind"],
            identifier=identifier,
            patterns=patterns,
        )

    def without_overlaps(ordered: Column) -> Column:
        seed_ends = transform(
            ordered, lambda one: when(one["kind"].isNull(), 0).otherwise(one["end"])
        )

        def stands_free(one: Column, index: Column, covered_to: Column) -> Column:
            next_start = coalesce(get(ordered, index + 1)["start"], one["end"])
            return one["kind"].isNotNull() | (
                (covered_to[index] <= one["start"]) & (one["end"] <= next_start)
            )

        return let(
            prefix_scan(seed_ends, greatest),
            lambda ends: F.filter(ordered, lambda one, at: stands_free(one, at, ends)),
        )

    return let(
        sort_array(transform(concat(_find_seed_matches(text), unknown), slot)),
        without_overlaps,
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """A slot with the word before it, the two before it, one on each side, and the two after it."""

    def words(stretch: Column) -> Column:
        return regexp_extract_all(lower(stretch), lit(r"\p{L}+"), 0)

    def around(sides: Column) -> Column:
        slot, blank = lit(" _ "), lit(" ")
        second_last, last = (try_element_at(sides[0], lit(place)) for place in (-2, -1))
        first, second = (try_element_at(sides[1], lit(place)) for place in (1, 2))
        shapes = (
            (last, slot),
            (second_last, blank, last, slot),
            (last, slot, first),
            (slot, first, blank, second),
        )
        return array_compact(array(*(trim(concat(*shape)) for shape in shapes)))

    reach = lit(_CONTEXT_CHARS)
    return let(array(words(right(before, reach)), words(left(after, reach))), around)


def _sortable_span(start: Column, end: Column, kind: Column, learned: bool) -> Column:
    """A `span`, behind the fields that it is sorted by."""
    span = record(start=start, end=end, kind=kind, learned=lit(learned))
    return record(
        start=start,
        learned=lit(learned),
        place=array_position(lit(list(KINDS)), kind),
        span=span,
    )


def _wilson_lower_bound(share: Column, size: Column) -> Column:
    """The lower end of Wilson's interval for a share observed among `size` cases."""
    slack = _Z_95**2 / size
    return (
        share + slack / 2 - sqrt(slack * share * (1 - share) + slack * slack / 4)
    ) / (1 + slack)
