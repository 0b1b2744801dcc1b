"""Tests for the abuse grammar and toxicity model training. All abusive text here is synthetic."""

import random

import pytest

from studylake.llm.abuse_grammar import AbuseGrammar
from studylake.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from studylake.llm.transducers import Arc, Transducer
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_documents_df,
    labels,
    generate_text,
)

GRAMMAR = AbuseGrammar({"zork*": 0.5})


def test_composition_multiplies_arc_weights_and_sums_over_paths():
    def copy_or_emit_b(_, symbol):
        return Arc(symbol, 1.0, None), Arc("b", 0.5, None)

    def count_b_symbols(count, symbol):
        return [Arc(symbol, 1.0, min(count + (symbol == "b"), 2))]

    single_b_acceptor = Transducer.from_rules(
        "ab", 0, count_b_symbols, lambda count: 3.0 * (count == 1)
    )
    composed = Transducer.from_rules("ab", None, copy_or_emit_b).then(single_b_acceptor)
    assert composed.weigh([("a", 1.0), ("a", 10.0)]) == 0.5 * 3 + 0.5 * 10 * 3
    assert composed.weigh([]) == 0


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1]),
        ("YOU are an Idiot! Nice day. Losers, all", [2, 1]),
        ("That was stupid of you", [2]),
        ("You are not an idiot", [0.2]),
        ("You aren't a stupid worthless clown", [0.6]),
        ("No, you idiot", [2]),
        ("not nice but stupid", [1]),
        ("He said you are an idiot", [0.5]),
        ('The sign read "idiot" you moron', [0.5 + 2]),
        ("I will kill you", [3]),
        ("I will never hurt you", [0.3]),
        ("Kill the process", [0.05]),
        ("The skill of a trashcan oxymoron", []),
        ("zorkish zork azork", [1]),
        ("idiot " * 50, [4]),
        (None, []),
    ],
)
def test_clause_weights_reflect_target_negation_and_reported_speech(text, weights):
    assert [match.weight for match in GRAMMAR.matches(text)] == pytest.approx(weights)


def test_untrained_model_scores_depend_on_clause_context():
    texts = ["You idiot.", "You are no idiot.", "She said he called her an idiot.", ""]
    scores = [ToxicityModel(GRAMMAR).assess(text)[0] for text in texts]
    assert scores[0] > 0.7 > 0.2 > max(scores[1:])


def test_learns_foreign_language_insults_despite_duplicate_documents(spark):
    rng = random.Random(1)

    def make_text(is_toxic):
        words = generate_text(rng, 80).split(" ")
        for _ in range(3 * is_toxic):
            insult = (
                rng.choice(["grux", "zwolk"])
                + rng.choice("aeiou")
                + rng.choice("lmnrst")
            )
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    label_values = [1] * 30 + [int(n % 8 == 0) for n in range(400)]
    texts = [f"{make_text(1)} ba quaxy de"] * 30 + [*map(make_text, label_values[30:])]
    model = fit_toxicity_model(
        make_documents_df(spark, texts), labels(spark, "toxic", label_values[:300])
    )
    held_out_texts = [
        *texts[300:],
        "quaxy quaxy. quaxy",
        f"{generate_text(rng, 20_000)} {make_text(1)}",
    ]
    scores = collect_ordered_by_id(
        score_toxicity(make_documents_df(spark, held_out_texts), model), "score"
    )
    assert [int(score >= 0.7) for score in scores] == [*label_values[300:], 0, 1]
