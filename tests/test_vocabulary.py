"""Tests for matching names against reference vocabularies. Misspellings and countries are synthetic."""

from studylake.quality import vocabulary
from tests.builders import (
    make_flat_record,
    collect_sorted_rows,
    make_staging_df,
    make_exchange_df,
)


def test_suggests_closest_country_by_edit_distance(spark):
    countries_df = make_exchange_df(
        spark, "countries", [(1, "Utopia"), (2, "Etopia"), (3, "Île Verte")]
    )
    locations = "a, utopia|a, Atopia|a, atopia|a, Ile Vert|a, Uotpia|a, Narnia|a,|a"
    result_df = vocabulary.find_unknown_countries(
        make_staging_df(spark, make_flat_record(locations=locations)), countries_df
    )
    assert collect_sorted_rows(result_df) == [
        ("Atopia", 2, "Etopia", 1),
        ("Ile Vert", 1, "Île Verte", 2),
        ("Narnia", 1, None, None),
        ("Uotpia", 1, "Utopia", 2),
    ]


def test_conditions_use_strictest_applicable_match_type(spark):
    synonyms = {
        "Chronic Obstructive Pulmonary Disease": [],
        "Myocardial Infarction": ["Heart Attack"],
        "Type 2 Diabetes": [],
        "Acute Renal Failure": [],
        "Acute Respiratory Failure": [],
        "Hepatitis A": [],
    }
    terms = [(term_id, *entry) for term_id, entry in enumerate(synonyms.items())]
    condition_cells = [
        "heart attack|COPD|Diabetes, Type 2|Type 1 Diabetes|Severe heart attack|Non heart attack",
        "Myocardal infarction|myocardial infarction|A.R.F.|Haert attack|Hepatitis B|?",
    ]
    result_df = vocabulary.match_condition_terms(
        make_staging_df(
            spark, *(make_flat_record(conditions=cell) for cell in condition_cells)
        ),
        make_exchange_df(spark, "vocabulary", terms),
    )
    assert collect_sorted_rows(result_df, "name", "term", "match_type") == [
        ("?", None, "unmatched"),
        ("A.R.F.", None, "ambiguous"),
        ("Copd", "Chronic Obstructive Pulmonary Disease", "abbreviation"),
        ("Diabetes, Type 2", "Type 2 Diabetes", "same_words"),
        ("Haert Attack", "Myocardial Infarction", "typo"),
        ("Heart Attack", "Myocardial Infarction", "synonym"),
        ("Hepatitis B", None, "unmatched"),
        ("Myocardal Infarction", "Myocardial Infarction", "typo"),
        ("Myocardial Infarction", "Myocardial Infarction", "exact"),
        ("Non Heart Attack", None, "unmatched"),
        ("Severe Heart Attack", "Myocardial Infarction", "extra_word"),
        ("Type 1 Diabetes", None, "unmatched"),
    ]


def test_frequent_names_one_edit_apart_are_not_merged(spark):
    records_df = make_staging_df(
        spark, *[make_flat_record(conditions="Sjöbalin Palsy|Sjöbalon Palsy")] * 5
    )
    terms_df = make_exchange_df(spark, "vocabulary", [(1, "Sjöbalin palsy", [])])
    result_df = vocabulary.match_condition_terms(records_df, terms_df)
    assert collect_sorted_rows(result_df, "term_id", "match_type", "suggestion") == [
        (None, "possible_typo", "Sjöbalin palsy"),
        (1, "exact", None),
    ]
