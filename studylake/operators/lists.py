"""Parse the array columns of a study record from its raw fields.

Nested records use JSON arrays and flat records use pipe-delimited strings. Source order is preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    concat,
    element_at,
    get,
    instr,
    isnotnull,
    left,
    lit,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from studylake.functions.arrays import non_null_elements
from studylake.functions.codes import OUTCOME_TYPES, clean_enum
from studylake.functions.json_values import variant_to_count
from studylake.functions.text import (
    clean_text,
    split_comma_delimited,
    split_pipe_delimited,
    title_case,
)
from studylake.operators.payloads import raw


def conditions() -> Column:
    """Return deduplicated condition names in title case."""
    nested = array_compact(transform(raw("condition_list"), clean_text))
    names = _select_by_layout(nested, split_pipe_delimited(raw("conditions")))
    return array_distinct(transform(names, title_case))


def parse_sponsors() -> Column:
    """Parse ``name``, ``agency_class`` and ``role`` for the lead sponsor, then each collaborator."""

    def build_sponsor(name: Column, agency_class: Column, position: Column) -> Column:
        role = when(position == 0, "LEAD").otherwise("COLLABORATOR")
        return _struct(name=name, agency_class=agency_class, role=role)

    nested = transform(
        concat(array(raw("lead_sponsor")), raw("collaborators")),
        lambda entry, position: build_sponsor(
            clean_text(entry["name"]), clean_enum(entry["class"]), position
        ),
    )
    flat = transform(
        split_pipe_delimited(raw("sponsors")),
        lambda name, position: build_sponsor(name, _null_string(), position),
    )
    return _filter_non_null("name", _select_by_layout(nested, flat))


def extract_raw_sponsors() -> Column:
    """Extract raw ``name`` and ``agency_class``. Unlike :func:`parse_sponsors`, keep unnamed sponsors."""
    nested = concat(array(raw("lead_sponsor")), raw("collaborators"))
    names = _select_by_layout(nested["name"], split_pipe_delimited(raw("sponsors")))
    pairs = arrays_zip(names, _select_by_layout(nested["class"], array()))
    return pairs.cast("array<struct<name: string, agency_class: string>>")


def parse_interventions() -> Column:
    """Parse ``intervention_type``, ``name`` and ``description``. The flat format is ``Type: Name``."""
    nested = transform(
        raw("intervention_list"),
        lambda entry: _struct(
            intervention_type=clean_enum(entry["type"]),
            name=clean_text(entry["name"]),
            description=clean_text(entry["description"]),
        ),
    )
    flat = transform(
        split_pipe_delimited(raw("interventions")),
        lambda item: _struct(
            intervention_type=clean_enum(left(item, instr(item, ":") - 1)),
            name=clean_text(substr(item, instr(item, ":") + 1)),
            description=_null_string(),
        ),
    )
    return _filter_non_null("name", _select_by_layout(nested, flat))


def locations() -> Column:
    """Parse ``facility``, ``city``, ``state`` and ``country`` for every site, keeping duplicates.

    The flat format is ``Facility, City, State, Country``, but parts can be missing and names can
    contain commas. The first part is used as the facility and the rest are indexed from the end.
    """

    def build_location(parts: Column) -> Column:
        def get_part_from_end(offset: int) -> Column:
            return when(array_size(parts) > offset, element_at(parts, -offset))

        return _struct(
            facility=get(parts, 0),
            city=get_part_from_end(3),
            state=get_part_from_end(2),
            country=title_case(get_part_from_end(1)),
        )

    nested = transform(
        raw("location_list"),
        lambda entry: _struct(
            facility=clean_text(entry["facility"]),
            city=clean_text(entry["city"]),
            state=clean_text(entry["state"]),
            country=title_case(clean_text(entry["country"])),
        ),
    )
    location_parts = transform(
        split_pipe_delimited(raw("locations")), split_comma_delimited
    )
    return _select_by_layout(nested, transform(location_parts, build_location))


def countries() -> Column:
    """Return the site country names. Much cheaper than deriving them from :func:`locations`."""
    nested = transform(raw("location_list")["country"], clean_text)
    items_with_country = F.filter(
        split_pipe_delimited(raw("locations")), lambda item: item.contains(",")
    )
    flat = transform(
        items_with_country, lambda item: clean_text(substring_index(item, ",", -1))
    )
    return transform(
        array_distinct(array_compact(_select_by_layout(nested, flat))), title_case
    )


def parse_outcomes() -> Column:
    """Parse ``outcome_type``, ``measure`` and ``time_frame``, ordered primary, secondary, other."""

    def parse_outcomes_of_type(outcome_type: str) -> Column:
        return transform(
            raw(f"{outcome_type.lower()}_outcomes"),
            lambda entry: _struct(
                outcome_type=lit(outcome_type),
                measure=clean_text(entry["measure"]),
                time_frame=clean_text(entry["timeFrame"]),
            ),
        )

    return _filter_non_null(
        "measure", concat(*map(parse_outcomes_of_type, OUTCOME_TYPES))
    )


def adverse_events() -> Column:
    """Parse ``event_term``, ``is_serious``, ``organ_system`` and the per-arm counts in ``arms``."""

    def parse_arm_counts(stats: Column) -> Column:
        return _struct(
            affected=variant_to_count(stats["numAffected"]),
            at_risk=variant_to_count(stats["numAtRisk"]),
        )

    def parse_events(field: str, is_serious: bool) -> Column:
        return transform(
            raw(field),
            lambda entry: _struct(
                event_term=clean_text(entry["term"]),
                is_serious=lit(is_serious),
                organ_system=clean_text(entry["organSystem"]),
                arms=transform(non_null_elements(entry["stats"]), parse_arm_counts),
            ),
        )

    all_events = concat(
        parse_events("serious_events", True), parse_events("other_events", False)
    )
    return _filter_non_null("event_term", all_events)


def _select_by_layout(nested: Column, flat: Column) -> Column:
    return when(col("is_nested"), nested).otherwise(flat)


def _filter_non_null(field: str, entries: Column) -> Column:
    return F.filter(entries, lambda entry: isnotnull(entry[field]))


def _null_string() -> Column:
    return lit(None).cast("string")


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
