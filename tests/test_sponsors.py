"""Tests comparing sponsor networks, PageRank and name clusters with brute force. All sponsors are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from studylake.analytics import sponsors
from studylake.operators import page_rank, pairs
from tests import brute_force
from tests.builders import collect_rows, collect_sorted_rows, make_warehouse_tables

SPONSOR_IDS = range(0, 600, 3)


@pytest.fixture(scope="module")
def links():
    """Return skewed study-sponsor rows, including unknown sponsor IDs and duplicates.

    Two studies have many sponsors, and one sponsor leads about a third of the other studies.
    """
    rng = random.Random(4)
    rows = [("huge", sponsor, "COLLABORATOR") for sponsor in SPONSOR_IDS[:60]]
    rows += [("large", sponsor, "COLLABORATOR") for sponsor in SPONSOR_IDS[40:70]]
    rows += [("large", sponsor, "LEAD") for sponsor in SPONSOR_IDS[60:80]]
    for study in ["huge", *map(str, range(70))]:
        rows.append((study, rng.choice([0, *rng.sample(SPONSOR_IDS, 2)]), "LEAD"))
        for sponsor in rng.sample([*SPONSOR_IDS, *range(1, 60, 3)], rng.randrange(3)):
            rows.append(
                (study, sponsor, rng.choice(["COLLABORATOR"] * 4 + ["LEAD", "FUNDER"]))
            )
    return rows + rows[-10:]


@pytest.fixture
def tables(spark, links):
    sponsor_rows = [(sponsor, f"Sponsor {sponsor}", None) for sponsor in SPONSOR_IDS]
    return make_warehouse_tables(spark, sponsors=sponsor_rows, study_sponsors=links)


def same_study_link_pairs(links):
    valid_links = {link for link in links if link[1] in SPONSOR_IDS}
    return [
        (a, b)
        for a, b in product(valid_links, repeat=2)
        if a[0] == b[0] and a[1] != b[1]
    ]


def test_networks_and_partner_counts_match_brute_force(tables, links):
    partner_pairs = {(a[1], b[1]) for a, b in same_study_link_pairs(links)}
    networks = brute_force.components(SPONSOR_IDS, partner_pairs)
    partner_counts = Counter(sponsor for sponsor, _ in partner_pairs)
    assert collect_sorted_rows(sponsors.find_partner_networks(tables)) == [
        (
            sponsor,
            min(networks[sponsor]),
            len(networks[sponsor]),
            partner_counts[sponsor],
        )
        for sponsor in SPONSOR_IDS
    ]


@pytest.mark.parametrize("edges_per_member", [1, 1000])
def test_pagerank_matches_brute_force_with_and_without_edge_pooling(
    tables, links, monkeypatch, edges_per_member
):
    monkeypatch.setattr(page_rank, "MAX_EDGES_PER_MEMBER", edges_per_member)
    edge_weights = Counter(
        (a[1], b[1])
        for a, b in same_study_link_pairs(links)
        if (a[2], b[2]) == ("COLLABORATOR", "LEAD")
    )
    scores = dict(collect_rows(sponsors.compute_pagerank(tables)))
    assert scores == pytest.approx(
        brute_force.page_rank(SPONSOR_IDS, edge_weights), rel=1e-11
    )


def test_sponsors_without_studies_are_isolated_nodes(spark):
    tables = make_warehouse_tables(
        spark, sponsors=[(1, "A", None), (2, "Zoo", None)], study_sponsors=[]
    )
    assert collect_sorted_rows(sponsors.find_partner_networks(tables)) == [
        (1, 1, 1, 0),
        (2, 2, 1, 0),
    ]
    assert collect_sorted_rows(sponsors.compute_pagerank(tables)) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_name_clusters_match_brute_force(spark):
    rng = random.Random(5)
    names = [
        "The Owl-Lab",
        "owl lab",
        " THE  owl labs",
        "The The Owl Lab",
        "Theowllab",
        "-",
        "?!",
    ]
    names += [
        "".join(rng.choices("abÉ1 -", k=rng.randrange(4, 11))) for _ in range(200)
    ]
    study_counts = Counter(rng.choices(range(len(names)), k=150))
    tables = make_warehouse_tables(
        spark,
        sponsors=[(sponsor_id, name, None) for sponsor_id, name in enumerate(names)],
        study_sponsors=[
            (str(n), sponsor, "LEAD")
            for n, sponsor in enumerate(study_counts.elements())
        ],
    )

    normalized_names = [
        "".join(filter(str.isalnum, n.strip().lower().removeprefix("the ")))
        for n in names
    ]
    matches = [
        (a, b)
        for (a, name_a), (b, name_b) in combinations(enumerate(normalized_names), 2)
        if name_a and name_b and brute_force.edit_distance(name_a, name_b) <= 1
    ]
    assert collect_sorted_rows(sponsors.cluster_sponsor_names(tables)) == [
        (
            sponsor,
            min(cluster),
            len(cluster),
            names[min(cluster, key=lambda n: (-study_counts[n], n))],
        )
        for sponsor, cluster in sorted(
            brute_force.components(range(len(names)), matches).items()
        )
    ]


def test_partner_counts_avoid_pair_explosion_for_two_shared_large_studies(
    spark, monkeypatch
):
    def tiled_join_spy(*args):
        joined_df = original_tiled_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    original_tiled_join = pairs.tiled_join
    monkeypatch.setattr(pairs, "tiled_join", tiled_join_spy)
    overlapping_links = [
        (study, n, "LEAD") for n in range(5000) for study in ("a", "b", f"own {n}")
    ]
    sponsor_rows = [(n, f"Sponsor {n}", None) for n in range(5002)]
    links = [*overlapping_links, ("a", 5000, "LEAD"), ("b", 5001, "LEAD")]
    result_df = sponsors.find_partner_networks(
        make_warehouse_tables(spark, sponsors=sponsor_rows, study_sponsors=links)
    )
    assert Counter(collect_rows(result_df, "partners")) == {(5001,): 5000, (5000,): 2}
    assert 0 < sum(join_row_counts) < 10
